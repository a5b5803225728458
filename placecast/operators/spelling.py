"""Names that are probably spellings of one name, by the letter groups that they share.

Two names can only be similar if they share one of their rarest letter groups: with
similarity ``t``, a name of n groups has at most n - t * n that the other lacks.  So
only names of about the same size that share one of their first few groups, rarest
first, meet.  Long names often do without being similar; a sketch of SKETCH_BITS
bits tells nearly all of these apart before any pair is stored.
"""

from __future__ import annotations

import math
import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.stages import cut_lineage

# The plain form is made in Python workers; ship this module's code with it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Characters with the Unicode property White_Space.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A bit of a name's sketch tells whether the number of its letter groups with that hash is odd.
SKETCH_BITS = 256
SKETCH = [f"bits{i}" for i in range(SKETCH_BITS // 64)]


def plain_form(name: str) -> str:
    """Compatibility characters replaced, lower case, single spaces and none at the ends; accents stay."""
    return re.sub(f"[{WHITE_SPACE}]+", " ", unicodedata.normalize("NFKC", name).lower()).strip(" ")


def letter_groups(plain: DataFrame) -> DataFrame:
    """Each distinct ``plain`` form that isn't empty, stored with an id, its letter groups (rarest first), their number and its sketch."""
    padded = F.concat(F.lit(" "), F.col("plain"), F.lit(" "))
    groups = F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("plain")), lambda i: F.substr(padded, i, F.lit(3))))
    forms = plain.where("plain <> ''").distinct().withColumn("groups", groups)
    each = forms.select("plain", F.explode("groups").alias("group"))
    rarity = each.groupBy("group").agg(F.count("plain").alias("n"))
    bit = F.pmod(F.xxhash64("group"), F.lit(SKETCH_BITS))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    sketch = [F.bit_xor(F.when(F.floor(bit / 64) == i, mask).otherwise(F.lit(0).cast("long"))).alias(w) for i, w in enumerate(SKETCH)]
    # A name has no more groups than characters.
    rarest = each.join(rarity, "group").groupBy("plain").agg(F.sort_array(F.collect_list(F.struct("n", "group"))).alias("groups"), *sketch)
    sets = rarest.select(F.monotonically_increasing_id().alias("id"), "plain", F.col("groups.group").alias("groups"), F.size("groups").alias("size"), *SKETCH)
    return cut_lineage(sets, "letter_groups")


def candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (id_a, id_b) of ``letter_groups`` rows with every pair that is similar, and few others."""
    # Of two similar names, a has at most as many groups as b.  Their common groups are at least this share of each one's.
    share = {"a": 2 * threshold / (1 + threshold), "b": threshold}
    # Sizes of similar names are in the same class or in neighbouring ones.
    size_class = F.floor(F.log("size") / (abs(math.log(threshold)) + 1e-6))
    classes = {"a": F.array(size_class), "b": F.array(size_class, size_class - 1)}

    def keys(s: str) -> DataFrame:
        first = F.slice("groups", 1, F.col("size") - F.ceil(F.col("size") * share[s] - 1e-9).cast("int") + 1)
        each_class = sets.select("id", "size", *SKETCH, first.alias("first"), F.explode(classes[s]).alias("class"))
        own = [F.col(c).alias(f"{c}_{s}") for c in ("id", "size", *SKETCH)]
        return each_class.select("class", F.explode("first").alias("group"), *own)

    ordered = (F.col("size_a") < F.col("size_b")) | ((F.col("size_a") == F.col("size_b")) & (F.col("id_a") < F.col("id_b")))
    fits = F.col("size_a") >= F.col("size_b") * threshold - 1e-9
    # Every odd bit of both sketches together stands for at least one group that only one of the names has.
    apart = sum((F.bit_count(F.col(f"{w}_a").bitwiseXOR(F.col(f"{w}_b"))) for w in SKETCH), F.lit(0))
    close = apart <= (F.col("size_a") + F.col("size_b")) * ((1 - threshold) / (1 + threshold)) + 1e-9
    # Few rows make many pairs: both sides are shuffled, so that no single task compares them all.
    return keys("a").hint("merge").join(keys("b"), ["class", "group"]).where(ordered & fits & close).select("id_a", "id_b").distinct()


def name_variants(names: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of different names with a similarity of at least ``threshold`` (above 0): name_a, name_b, similarity.

    ``names`` has distinct values of ``name``.  The similarity is the share of common ones
    among all letter groups of both plain forms, where a group is three
    characters in a row, with a space at both ends of the name; equal plain forms have
    similarity 1.  name_a is the smaller by its UTF-8 bytes.
    """
    if threshold <= 0:
        raise ValueError("the threshold must be above 0")

    @F.pandas_udf("string")
    def plain(column: pd.Series) -> pd.Series:
        return column.map(plain_form)

    named = cut_lineage(names.where("name IS NOT NULL").select("name", plain("name").alias("plain")), "plain_names")
    sets = letter_groups(named.select("plain"))
    a, b = (sets.select(*[F.col(c).alias(f"{c}_{s}") for c in ("id", "plain", "groups")]) for s in "ab")
    common = F.size(F.array_intersect("groups_a", "groups_b"))
    compared = candidates(sets, threshold).join(a, "id_a").join(b, "id_b").withColumn("similarity", common / (F.size("groups_a") + F.size("groups_b") - common))
    similar = compared.where(F.col("similarity") >= threshold).select("plain_a", "plain_b", "similarity")
    own = named.select(F.col("plain").alias("plain_a"), F.col("plain").alias("plain_b"), F.lit(1.0).alias("similarity")).distinct()
    one, other = (named.select(F.col("plain").alias(f"plain_{s}"), F.col("name").alias(f"own_{s}")) for s in "ab")
    found = similar.union(own).join(one, "plain_a").join(other, "plain_b")
    # Names of one plain form meet in both orders.
    found = found.where((F.col("plain_a") != F.col("plain_b")) | (F.col("own_a") < F.col("own_b")))
    return found.select(F.least("own_a", "own_b").alias("name_a"), F.greatest("own_a", "own_b").alias("name_b"), "similarity")
