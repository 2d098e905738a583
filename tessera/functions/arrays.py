"""Array arithmetic on logit and vector columns, kept inside the JVM.

All arithmetic casts the float elements to double first, so sums accumulate in
double precision whatever the stored element type is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a bound variable.

    Row-level values used inside a lambda (a row maximum inside ``transform``)
    would otherwise be re-evaluated for every element once the optimiser inlines
    projections.  ``aggregate`` over a one-element array binds the value as the
    accumulator and hands it to the finish function exactly once.
    """
    return F.aggregate(F.array(F.lit(1)), value, lambda acc, _x: acc, body)


def to_double(arr: Column | str) -> Column:
    return F.transform(as_col(arr), lambda x: x.cast("double"))


def array_sum(arr: Column | str) -> Column:
    return F.aggregate(as_col(arr), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double"))


def log_sum_exp(arr: Column | str) -> Column:
    """ln(sum(exp(x))) computed with the max shift."""
    a = as_col(arr)
    return let(
        F.array_max(a).cast("double"),
        lambda mx: mx + F.log(F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + F.exp(x.cast("double") - mx))),
    )


def scaled(arr: Column | str, temperature: float) -> Column:
    return F.transform(as_col(arr), lambda x: x.cast("double") / F.lit(float(temperature)))


def softmax(arr: Column | str, temperature: float = 1.0) -> Column:
    """Max-shifted softmax as array<double>."""
    a = as_col(arr)
    if temperature != 1.0:
        a = scaled(a, temperature)

    def with_max(mx):
        total = F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + F.exp(x.cast("double") - mx))
        return let(total, lambda tot: F.transform(a, lambda x: F.exp(x.cast("double") - mx) / tot))

    return let(F.array_max(a).cast("double"), with_max)


def log_softmax(arr: Column | str) -> Column:
    a = as_col(arr)
    return let(log_sum_exp(a), lambda lse: F.transform(a, lambda x: x.cast("double") - lse))


def token_log_prob(arr: Column | str, token: Column | str) -> Column:
    """log p of one entry (0-based index) of a logit row."""
    a = as_col(arr)
    return F.element_at(a, as_col(token) + 1).cast("double") - log_sum_exp(a)


def argmax(arr: Column | str) -> Column:
    """0-based index of the largest element, lowest index on ties."""
    a = as_col(arr)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def entropy(probs: Column | str) -> Column:
    """-sum p ln p with 0 ln 0 = 0."""
    return F.aggregate(
        as_col(probs),
        F.lit(0.0).cast("double"),
        lambda acc, p: acc - F.when(p > 0, p * F.log(p)).otherwise(F.lit(0.0)),
    )


def pop_stddev(arr: Column | str) -> Column:
    a = as_col(arr)
    n = F.size(a).cast("double")
    return let(
        array_sum(a) / n,
        lambda mean: F.sqrt(
            F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + (x.cast("double") - mean) * (x.cast("double") - mean)) / n
        ),
    )


def dot(a: Column | str, b: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(as_col(a), as_col(b), lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def l2_norm(a: Column | str) -> Column:
    return F.sqrt(F.aggregate(as_col(a), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def cosine(a: Column | str, b: Column | str) -> Column:
    """Cosine similarity in double; both zero vectors give 1, one zero vector gives 0."""
    na, nb = l2_norm(a), l2_norm(b)
    return (
        F.when((na == 0) & (nb == 0), F.lit(1.0))
        .when((na == 0) | (nb == 0), F.lit(0.0))
        .otherwise(dot(a, b) / (na * nb))
    )


def normalize(a: Column | str, p: float) -> Column:
    """Vector normalisation: p=-1 none, 0 max-abs to the int16 range, 1 taxicab, 2 Euclid, else p-norm.

    A zero vector gives zeros.
    """
    arr = as_col(a)
    if p < 0:
        return to_double(arr)
    if p == 0:
        norm = F.aggregate(arr, F.lit(0.0).cast("double"), lambda acc, x: F.greatest(acc, F.abs(x.cast("double")))) / F.lit(32760.0)
    elif p == 2:
        norm = l2_norm(arr)
    else:
        norm = F.pow(
            F.aggregate(arr, F.lit(0.0).cast("double"), lambda acc, x: acc + F.pow(F.abs(x.cast("double")), F.lit(float(p)))),
            F.lit(1.0 / p),
        )
    return F.when(arr.isNull(), F.lit(None)).otherwise(
        let(norm, lambda nv: F.transform(arr, lambda x: F.when(nv > 0, x.cast("double") / nv).otherwise(F.lit(0.0))))
    )


def candidates(arr: Column | str) -> Column:
    """Logit row as array<struct<id:int, logit:double>> in id order."""
    return F.transform(as_col(arr), lambda x, i: F.struct(i.cast("int").alias("id"), x.cast("double").alias("logit")))


def sort_by_logit(cands: Column) -> Column:
    """Candidates ordered by logit descending, ties by smaller id."""
    return F.transform(
        F.array_sort(F.transform(cands, lambda c: F.struct((-c["logit"]).alias("k"), c["id"].alias("id"), c["logit"].alias("logit")))),
        lambda s: F.struct(s["id"].alias("id"), s["logit"].alias("logit")),
    )


def renormalise(cands: Column, temperature: float = 1.0) -> Column:
    """Attach p = softmax(logit / t) over the given candidates."""
    t = F.lit(float(temperature))

    def with_max(mx):
        total = F.aggregate(cands, F.lit(0.0).cast("double"), lambda acc, c: acc + F.exp(c["logit"] / t - mx))
        return let(
            total,
            lambda tot: F.transform(
                cands,
                lambda c: F.struct(c["id"].alias("id"), c["logit"].alias("logit"), (F.exp(c["logit"] / t - mx) / tot).alias("p")),
            ),
        )

    return let(F.aggregate(cands, F.lit(-math.inf), lambda acc, c: F.greatest(acc, c["logit"] / t)), with_max)


def prefix_count_reaching(values: Column, threshold: float, strict: bool) -> Column:
    """Smallest m such that the sum of the first m values reaches the threshold (>=, or > when strict).

    Null when the threshold is never reached.  One pass over the array.
    """
    init = F.struct(F.lit(0.0).cast("double").alias("s"), F.lit(0).alias("i"), F.lit(None).cast("int").alias("m"))

    def step(acc, x):
        s = acc["s"] + x
        hit = (s > F.lit(threshold)) if strict else (s >= F.lit(threshold))
        return F.struct(
            s.alias("s"),
            (acc["i"] + 1).alias("i"),
            F.when(acc["m"].isNull() & hit, acc["i"] + 1).otherwise(acc["m"]).alias("m"),
        )

    return F.aggregate(values, init, step)["m"]
