"""Set-based text matching: normalised aliases, containment and shared words.

Containment ("a contains b or b contains a") is a theta condition that Spark
would plan as a nested loop over every pair.  Here it is an equi-join of the
shorter text with the substrings of the longer one.  Sharing two words is an
equi-join on pairs of words, or on sets of words where only the best match counts.
So the work grows with real matches, not with the product of both sides or with
texts that merely begin alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of the shorter text that are joined on; what follows them is compared afterwards.
HEAD = 24

# Distinct long words up to which all sets of a text's words are listed.
LISTED_WORDS = 10

# Accented Latin letters and their plain ASCII letter, for name normalisation.
ACCENTED = "áàâãäåāăąçćčďéèêëēėęěíìîïīįłñńňóòôõöøōőŕřśšşťţúùûüūůűųýÿžźżÁÀÂÃÄÅĀĂĄÇĆČĎÉÈÊËĒĖĘĚÍÌÎÏĪĮŁÑŃŇÓÒÔÕÖØŌŐŔŘŚŠŞŤŢÚÙÛÜŪŮŰŲÝŸŽŹŻ"
PLAIN = "aaaaaaaaaccdeeeeeeeeiiiiiilnnnoooooooorrssstttuuuuuuuuyyzzzAAAAAAAAACCCDEEEEEEEEIIIIIILNNNOOOOOOOORRSSSTTUUUUUUUUYYZZZ"


def ascii_key(col: Column) -> Column:
    """Transliterate Latin accents, lower-case, keep only a-z and 0-9."""
    t = F.regexp_replace(F.regexp_replace(col, "ß", "ss"), "[æÆ]", "ae")
    t = F.translate(t, ACCENTED, PLAIN)
    return F.regexp_replace(F.lower(t), "[^a-z0-9]", "")


def substring_hashes(col: Column, lengths: Column) -> Column:
    """The hash of every distinct substring that has one of the lengths."""
    def starting_at(i: Column) -> Column:
        fitting = F.filter(lengths, lambda n: n <= F.length(col) - i + 1)
        return F.transform(fitting, lambda n: F.xxhash64(F.substring(col, i, n)))

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), F.length(col)), starting_at)))


def containment_pairs(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """All (left row, right row) pairs where either key contains the other.

    Both inputs keep their columns; key columns must have different names.
    Empty keys never match.  Only lengths that the shorter texts have are cut out of
    the longer ones.  There are many more substrings than texts, which Spark's size
    estimate does not know, so merge joins are asked for: neither substrings nor texts
    are ever broadcast, and the driver's memory does not grow with them.
    """
    l = left.filter(F.length(left_key) > 0)
    r = right.filter(F.length(right_key) > 0)

    def inside(inner: DataFrame, inner_key: str, outer: DataFrame, outer_key: str) -> DataFrame:
        heads = inner.withColumn("_part", F.xxhash64(F.substring(inner_key, 1, HEAD)))
        lengths = inner.agg(F.collect_set(F.least(F.length(inner_key), F.lit(HEAD))).alias("_lengths"))
        whole = outer.withColumn("_whole", F.xxhash64(outer_key))
        parts = whole.select("_whole", outer_key).distinct().crossJoin(lengths).select(
            "_whole", F.explode(substring_hashes(F.col(outer_key), F.col("_lengths"))).alias("_part")
        )
        pairs = heads.join(parts.hint("merge"), "_part").join(whole.hint("merge"), "_whole")
        return pairs.filter(F.col(outer_key).contains(F.col(inner_key))).select(*l.columns, *r.columns)

    return inside(r, right_key, l, left_key).unionByName(inside(l, left_key, r, right_key)).distinct()


def long_words(col: Column, min_len: int = 4) -> Column:
    """Words split on white space with more than min_len - 1 characters (repeats kept)."""
    return F.filter(F.split(col, r"\s+"), lambda w: F.length(w) >= min_len)


def shared_words(text: Column, name: Column) -> Column:
    """How many long words of `text`, repeats included, `name` has too."""
    return F.size(F.filter(long_words(text), lambda w: F.array_contains(long_words(name), w)))


def word_sharing_pairs(texts: DataFrame, text_key: str, names: DataFrame, name_key: str) -> DataFrame:
    """All (text row, name row) pairs with two or more `shared_words`.

    Rows meet on pairs of words.  A word that a text repeats makes a pair with
    itself, which every word of a name does as well.
    """
    def pairs(words: Column, gap: int) -> Column:
        ordered = F.array_sort(words)
        return F.array_distinct(F.flatten(F.transform(
            ordered, lambda a, i: F.transform(F.slice(ordered, i + 1 + gap, F.size(ordered)), lambda b: F.struct(a.alias("a"), b.alias("b")))
        )))

    t = texts.withColumn("_pair", F.explode(pairs(long_words(F.col(text_key)), 1)))
    n = names.withColumn("_pair", F.explode(pairs(F.array_distinct(long_words(F.col(name_key))), 0)))
    return t.join(n.hint("merge"), "_pair").drop("_pair").distinct()


def word_sets(words: Column) -> Column:
    """Every set of the distinct words, each in order with a blank before every word."""
    ordered = F.array_sort(F.array_distinct(words))
    return F.aggregate(ordered, F.array(F.lit("")), lambda sets, w: F.concat(sets, F.transform(sets, lambda s: F.concat(s, F.lit(" "), w))))


def most_shared_words(texts: DataFrame, text_key: str, names: DataFrame, name_key: str, value: str) -> DataFrame:
    """For each text that has two or more `shared_words` with a name: their greatest
    number `shared` and the smallest `value` of the names that have it.

    Names are first reduced to one value per set of words, so that the work grows with
    the texts and names even where very many of them have the same words.  Texts and
    names with more than LISTED_WORDS distinct words have too many sets and meet in pairs.
    """
    def split(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        few = F.size(F.array_distinct(long_words(F.col(key)))) <= LISTED_WORDS
        return rows.filter(few), rows.filter(~few)

    (t, long_texts), (n, long_names) = split(texts.select(text_key), text_key), split(names.select(name_key, value), name_key)
    owners = n.select(value, F.explode(word_sets(long_words(F.col(name_key)))).alias("_set")).groupBy("_set").agg(F.min(value).alias(value))
    asked = t.select(text_key, F.explode(word_sets(long_words(F.col(text_key)))).alias("_set"))
    asked = asked.withColumn("shared", shared_words(F.col(text_key), F.col("_set"))).filter("shared > 1")
    found = asked.join(owners.hint("merge"), "_set").select(text_key, "shared", value)
    for some, others in ((long_texts, names.select(name_key, value)), (t, long_names)):
        pairs = word_sharing_pairs(some, text_key, others, name_key)
        found = found.unionByName(pairs.select(text_key, shared_words(F.col(text_key), F.col(name_key)).alias("shared"), value))
    best = found.groupBy(text_key).agg(F.min(F.struct((-F.col("shared")).alias("less"), value)).alias("b"))
    return best.select(text_key, (-F.col("b.less")).alias("shared"), F.col(f"b.{value}").alias(value))
