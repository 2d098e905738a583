"""Find credentials in texts, and weak candidates whose other parts stand near.

A credential often has parts: an identifier, a secret, an endpoint.  Assignments to
secret names, access key ids and long hex strings count by themselves.  A random
looking string, a login or a URL counts only if the part that completes it lies
within the same scope of characters.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.arrays import let

SCOPE_CHARS = 200

#: Kinds of spans in order of precedence, with their patterns and the least length of what counts.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
LOGIN = r"""(?i:\b(?:user|username|login|account|client_id|access_key_id))["']?\x20*[:=]\x20*["']?[A-Za-z0-9@+/_.-]{3,}"""
ENDPOINT = r"""\b[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+"""
LOOSE = r"(?<![A-Za-z0-9+/_-])(?=[a-z+/_-]*[A-Z0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{32,}"
KINDS = ("assign", "access", "hex", "key", "login", "endpoint")
BASE_KINDS = KINDS[:3]
ASSIGNED_CHARS = 6

SPAN = "array<struct<start: int, rank: int, end: int>>"

#: Running totals are built in pieces of this size, as each step copies what its piece has so far.
PIECE = 256
#: Step sizes of a search by halves, enough for an array of any text's matches.
HALVES = [1 << i for i in range(29, -1, -1)]


def no_spans() -> Column:
    return F.array().cast(SPAN)


def running_totals(values: Column) -> Column:
    """Sums of the values up to each place."""

    def summed(part: Column, before: Column) -> Column:
        totals = F.aggregate(part, F.array(before), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))
        return F.slice(totals, F.lit(2), F.size(part))

    def joined(pieces: Column) -> Column:
        sums = F.transform(pieces, lambda piece: F.aggregate(piece, F.lit(0), lambda a, x: a + x))
        return let(summed(sums, F.lit(0)), lambda ends: F.flatten(F.transform(pieces, lambda piece, i: summed(piece, F.when(i > 0, F.get(ends, i - 1)).otherwise(F.lit(0))))))

    cut = lambda all: F.transform(F.sequence(F.lit(0), F.floor((F.size(all) - 1) / PIECE).cast("int")), lambda i: F.slice(all, i * PIECE + 1, F.lit(PIECE)))
    return let(values, lambda all: let(cut(all), joined))


def spans_of(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """(start, rank of the kind, end) of all matches, leftmost first; positions in characters.

    The lengths of the matches and of the gaps between them give the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    rank = F.lit(KINDS.index(kind))

    def placed(matches: Column) -> Column:
        steps = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)), matches, lambda gap, match: F.length(gap) + F.length(match))
        spans = lambda ends: F.transform(matches, lambda match, i: F.struct((F.get(ends, i) - F.length(match)).alias("start"), rank.alias("rank"), F.get(ends, i).alias("end"), match.alias("match")))
        return let(running_totals(steps), spans)

    spans = let(found, placed)
    if keep is not None:
        spans = F.filter(spans, lambda s: keep(s["match"]))
    return F.when(text.rlike(pattern), F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"]))).otherwise(no_spans())


def below(ordered: Column, value: Column) -> Column:
    """How many numbers of an ordered array are smaller than the value."""
    fits = lambda n: (n <= F.size(ordered)) & (F.get(ordered, n - 1) < value)
    return F.aggregate(F.array(*map(F.lit, HALVES)), F.lit(0), lambda n, step: F.when(fits(n + step), n + step).otherwise(n))


def near(spans: Column, others: Column, scope: int) -> Column:
    """The spans with at least one of the others within `scope` characters before or after them.

    Only the neighbours in order of position are looked at, not every pair.
    """

    def kept(sides: Column) -> Column:
        after = lambda s: F.get(sides["starts"], below(sides["starts"], s["end"])) - s["end"] <= scope
        before = lambda s: F.get(sides["ends"], below(sides["ends"], s["start"] - scope)) <= s["start"]
        return F.filter(spans, lambda s: F.coalesce(after(s), F.lit(False)) | F.coalesce(before(s), F.lit(False)))

    places = lambda side: F.sort_array(F.transform(others, lambda o: o[side]))
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), let(F.struct(places("start").alias("starts"), places("end").alias("ends")), kept)).otherwise(no_spans())


def find_secrets(docs: DataFrame, text: str = "text", scope: int = SCOPE_CHARS) -> DataFrame:
    """docs with `secrets`: an array of (start, end, kind) by start, ends exclusive.

    Spans of different kinds may overlap.  A null or empty text has an empty array.
    A column named `secrets` is replaced.
    """
    own = {name: f"_secrets_{name}" for name in ("text", "strong", "names", "loose")}
    body, strong, names, loose = (F.col(c) for c in own.values())
    of_kind = lambda spans, *kinds: F.filter(spans, lambda s: s["rank"].isin([KINDS.index(k) for k in kinds]))
    value_length = lambda match: F.length(F.regexp_extract(match, ASSIGN, 2)) >= ASSIGNED_CHARS
    steps = docs.drop("secrets").withColumn(own["text"], F.coalesce(F.col(text), F.lit("")))
    steps = steps.withColumn(own["strong"], F.concat(spans_of(body, ASSIGN, "assign", value_length), spans_of(body, ACCESS, "access"), spans_of(body, HEX, "hex")))
    steps = steps.withColumn(
        own["names"],
        F.concat(F.when(body.rlike("[:=]"), spans_of(body, LOGIN, "login")).otherwise(no_spans()), F.when(body.contains("://"), spans_of(body, ENDPOINT, "endpoint")).otherwise(no_spans())),
    )
    has_name = (F.size(names) > 0) | (F.size(of_kind(strong, "access")) > 0)
    steps = steps.withColumn(own["loose"], F.when(has_name, spans_of(body, LOOSE, "key")).otherwise(no_spans()))
    weak = F.concat(
        near(loose, F.concat(names, of_kind(strong, "access")), scope),
        near(names, F.concat(loose, of_kind(strong, "assign", "hex")), scope),
    )
    kinds = F.array(*map(F.lit, KINDS))
    spans = F.transform(F.sort_array(F.concat(strong, weak)), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), kinds[s["rank"]].alias("kind")))
    return steps.withColumn("secrets", spans).drop(*own.values())


def redact(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with each run of overlapping secrets replaced by a mark."""
    body = F.coalesce(text, F.lit(""))
    step = lambda a, s: F.when(
        s["start"] >= a["at"], F.struct(F.concat(a["out"], F.substring(body, a["at"] + 1, s["start"] - a["at"]), F.lit(mark)).alias("out"), s["end"].alias("at"))
    ).otherwise(F.struct(a["out"].alias("out"), F.greatest(a["at"], s["end"]).alias("at")))
    done = F.aggregate(secrets, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), step, lambda a: F.concat(a["out"], F.substring(body, a["at"] + 1, F.length(body))))
    return F.when(F.size(secrets) == 0, text).otherwise(done)
