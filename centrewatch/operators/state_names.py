"""One name for all spellings of a state."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from centrewatch.operators.components import connected_components
from centrewatch.session import materialize

# Shorter names that differ in a letter may well be different states.
MIN_FUZZY_LENGTH = 6


@F.pandas_udf(StringType())
def _composed(names: pd.Series) -> pd.Series:
    # Spark has no function for Unicode's composed form. Only distinct spellings come here.
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def _close_keys(keys: DataFrame) -> DataFrame:
    """Links (a, b) between keys one letter apart that have the same digits.

    Two such keys are equal once at most one letter is taken from each, so
    they meet at a shortened form, and no key is compared with all others.
    """
    long = keys.where(F.char_length("key") >= MIN_FUZZY_LENGTH)
    without = F.transform(F.sequence(F.lit(1), F.char_length("key")), lambda i: F.concat(
        F.substring("key", F.lit(1), i - 1), F.substring("key", i + 1, F.char_length("key"))))
    forms = long.select("key", F.explode(F.array_distinct(F.concat(F.array("key"), without))).alias("form"))
    digits = lambda c: F.regexp_replace(c, r"\P{Nd}", "")
    pairs = forms.withColumnRenamed("key", "a").join(forms.withColumnRenamed("key", "b"), "form").where("a < b")
    return pairs.where((F.levenshtein("a", "b") == 1) & (digits("a") == digits("b"))).select("a", "b").distinct()


def state_names(ops: DataFrame) -> DataFrame:
    """(spelling, name, rows) for every distinct text in ``state``.

    Spellings belong together when only case, white space or punctuation tells
    them apart, when long ones differ by one letter, or when others link them.
    The most frequent spelling of a group is its name, of equally frequent
    ones the first in code-point order.
    """
    spellings = ops.groupBy(F.col("state").alias("spelling")).agg(F.count("*").alias("rows"))
    keyed = materialize(spellings.withColumn("key", F.regexp_replace(F.lower(_composed("spelling")), r"[^\p{L}\p{M}\p{Nd}]", "")), "state_names")
    roots = connected_components(_close_keys(keyed.select("key").distinct()))
    grouped = keyed.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("group", F.coalesce("root", "key"))
    names = grouped.groupBy("group").agg(F.min(F.struct((-F.col("rows")).alias("n"), "spelling")).alias("_first"))
    return grouped.join(names, "group").select("spelling", F.col("_first.spelling").alias("name"), "rows")
