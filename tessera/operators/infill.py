"""Candidates for code completion in the middle of a text: end early, and count continuations of one another together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tessera.session import ship_package

LEAST_SHARE = 0.2


def join_continuations(p: np.ndarray, pieces: list[str]) -> np.ndarray:
    """Probabilities after each piece and the pieces that it begins are added up at the likelier one of both.

    An empty piece (a control token) takes no part.  Pairs are taken in order of the candidates.
    """
    where: dict[str, list[int]] = {}
    for i, piece in enumerate(pieces):
        where.setdefault(piece, []).append(i)
    pairs = sorted((i, j) for j, piece in enumerate(pieces) for n in range(1, len(piece) + 1) for i in where.get(piece[:n], ()) if i != j)
    p = p.copy()
    for i, j in pairs:
        if p[i] > 0 and p[j] > 0:
            kept, gone = (j, i) if p[j] > p[i] else (i, j)
            p[kept], p[gone] = p[kept] + p[gone], 0.0
    return p


def infill_survivors(ids: np.ndarray, p: np.ndarray, pieces: dict[int, str], ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and probabilities of the candidates that stay; `p` falls, and `ends` are the ids that end a text.

    If the ends are likely against an average text token, only they stay.  Otherwise text
    tokens need a fifth of all probability, then their even share.  If no text token
    stays, the first of `ends` is the only candidate.
    """
    ending = np.isin(ids, ends)
    if 3 * len(ids) * p[ending].sum() > p[~ending].sum():
        stays = ending
    else:
        p = join_continuations(p, ["" if end else pieces.get(i, "") for i, end in zip(ids.tolist(), ending)])
        text = ~ending & (p >= LEAST_SHARE)
        if not text.any():
            return np.array(ends[:1]), np.ones(1)
        even = p[text | ending].sum() / (text.sum() + 1)
        stays = ending | (text & (p >= even))
    return ids[stays], p[stays] / p[stays].sum()


def infill_candidates(spark: SparkSession, candidates: Column, pieces: dict[int, str], ends: list[int]) -> Column:
    """The survivors of an array of candidates (id, p) that is ordered by falling p."""
    ship_package(spark)

    @F.pandas_udf("array<struct<id:int,p:double>>")
    def kept(ids: pd.Series, ps: pd.Series) -> pd.Series:
        both = (infill_survivors(np.asarray(i), np.asarray(p, dtype=np.float64), pieces, ends) for i, p in zip(ids, ps))
        return pd.Series([[{"id": int(i), "p": float(p)} for i, p in zip(*row)] for row in both], dtype=object)

    return kept(F.transform(candidates, lambda c: c["id"].cast("int")), F.transform(candidates, lambda c: c["p"]))
