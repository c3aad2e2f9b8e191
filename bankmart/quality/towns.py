"""Resolve free-text addresses to towns so that reports group each town consistently.

No reference list of towns is needed. Most customers enter only their town, so each address maps
to the most frequent normalized location name that it contains.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    translate,
)

from bankmart.operators.joins import salted_join
from bankmart.workspace import written

TOWN_TABLE = "location_towns"

# Maximum number of leading words in a name used as the blocking key for candidate matches.
PREFIX_WORDS = 3

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def location_towns(customers: DataFrame) -> DataFrame:
    """Return the ``town`` and ``row_count`` for each distinct non-null ``location``.

    Locations are normalized to names by uppercasing a-z and tokenizing into words (sequences of
    ASCII letters, digits and non-ASCII characters). The town is the name with the highest row
    count whose words appear consecutively in the location. Ties are broken by fewest words, then
    lexicographically. A location with no words gets a null town.
    """
    uppercased = translate("location", string.ascii_lowercase, string.ascii_uppercase)
    normalized_name = array_join(
        regexp_extract_all(uppercased, lit(_WORD_PATTERN), 0), " "
    )
    counts = customers.dropna(subset="location").groupBy("location").count()
    locations = written(
        counts.toDF("location", "row_count").withColumn("name", normalized_name)
    )
    names = written(
        locations.filter(col("name") != "")
        .groupBy("name")
        .agg(F.sum("row_count").alias("weight"))
        .withColumns(
            {"name_no": monotonically_increasing_id(), "words": split("name", " ")}
        )
    )
    towns = names.select(col("name").alias("town"), (-col("weight")).alias("rarity"))
    best_town = F.min(struct("rarity", "length", "town"))["town"].alias("town")
    matches = (
        salted_join(_candidate_ngrams(names), towns, ["town"])
        .groupBy("name_no")
        .agg(best_town)
    )
    lookup = names.join(matches, "name_no").select("name", "town")
    return salted_join(locations, lookup, ["name"], "left").select(
        "location", "town", "row_count"
    )


def _candidate_ngrams(names: DataFrame) -> DataFrame:
    """Generate each name's word n-grams that match the prefix and word count of a known name.

    Building every n-gram would be cubic in address length. Prefix generation is linear, and the
    prefix rows omit the full address to keep the shuffle small.
    """

    def build_ngram(start: Column | int, length: Column | int) -> Column:
        return array_join(F.slice("words", start, length), " ")

    def explode_range(end: Column) -> Column:
        return explode(sequence(lit(1), end))

    word_count = size("words")
    start = col("start")
    length = col("length")
    prefix_index = names.groupBy(build_ngram(1, PREFIX_WORDS).alias("opening")).agg(
        collect_set(word_count).alias("lengths")
    )
    prefixes = (
        names.withColumn("start", explode_range(word_count))
        .withColumn("room", word_count - start + 1)
        .withColumn("length", explode_range(least("room", lit(PREFIX_WORDS))))
        .select("name_no", "start", "room", build_ngram(start, length).alias("opening"))
    )
    candidate_spans = (
        salted_join(prefixes, prefix_index, ["opening"])
        .withColumn("length", explode("lengths"))
        .filter(length <= col("room"))
    )
    town = build_ngram(start, length).alias("town")
    return candidate_spans.join(names, "name_no").select("name_no", length, town)
