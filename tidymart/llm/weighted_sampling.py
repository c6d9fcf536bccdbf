"""Document fingerprints by consistent weighted sampling.

A document is a bag of words, weighted by how often it has them. Each of many samples draws, for
every word, two gamma-distributed numbers and a uniform one from a hash of the word alone, and keeps the
word with the smallest value at its weight. Two documents agree in a sample with a
probability equal to their generalised Jaccard similarity: shared weight over joint weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidymart.llm.texts import words

SAMPLES = 48
#: Hexadecimal digits kept of each sample: different ones look equal once in 4,096 times.
DIGITS = 3


def _sample(number: int) -> Column:
    """The value of ``word`` in one sample at ``log_weight``. It depends on nothing but the word and its quantised
    weight, so equal values mean the same choice.

    The bits of one hash give five uniform numbers. The negative logarithm of the product of two is
    gamma-distributed with shape 2: one such number is the step between weights that count as equal, the
    other the value at weight 1; the fifth number shifts the steps.
    """
    bits = f"xxhash64(word, {number})"

    def product(first: int, second: int) -> str:
        return f"((({bits} >>> {first}) & 8191) + 0.5D) * ((({bits} >>> {second}) & 8191) + 0.5D) * {2.0**-26!r}D"

    step, value, shift = f"(-ln({product(0, 13)}))", f"(-ln({product(26, 39)}))", f"(({bits} >>> 52) * {2.0**-12!r}D)"
    return F.expr(f"{value} * exp({step} * ({shift} - 1D - floor(log_weight / {step} + {shift})))")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", samples: int = SAMPLES) -> DataFrame:
    """(id, fingerprint): ``DIGITS`` hexadecimal digits per sample. Texts without words, and null ones, have an
    empty fingerprint. The id can be a struct; repeated ids give one row of all their words."""
    bags = docs.select(F.col(id_col).alias("id"), F.sort_array(F.transform(words(F.col(text_col)), lambda w: F.xxhash64(w))).alias("sorted"))
    last = F.filter(F.sequence(F.lit(0), F.size("sorted") - 1), lambda i: ~F.get("sorted", i).eqNullSafe(F.get("sorted", i + 1)))
    ends = bags.select("id", "sorted", F.when(F.size("sorted") > 0, last).alias("ends"))
    terms = ends.select("id", "sorted", "ends", F.posexplode_outer("ends").alias("n", "end"))
    before = F.when(F.col("n") > 0, F.get("ends", F.col("n") - 1)).otherwise(-1)
    weighted = terms.select("id", F.get("sorted", "end").alias("word"), F.log((F.col("end") - before).cast("double")).alias("log_weight"))
    least = (F.min(_sample(i)).alias(f"s{i}") for i in range(samples))
    digits = (F.when(F.col(f"s{i}").isNotNull(), F.lpad(F.hex(F.xxhash64(f"s{i}").bitwiseAND(16**DIGITS - 1)), DIGITS, "0")) for i in range(samples))
    return weighted.groupBy("id").agg(*least).select("id", F.lower(F.concat_ws("", *digits)).alias("fingerprint"))


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Share of samples in which two fingerprints agree, an estimate of the generalised Jaccard similarity; two empty
    ones are alike, and an empty one is unlike any other."""
    equal = F.size(F.filter(F.sequence(F.lit(0), F.lit(samples - 1)), lambda i: F.substr(a, i * DIGITS + 1, F.lit(DIGITS)) == F.substr(b, i * DIGITS + 1, F.lit(DIGITS))))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(equal / samples)
