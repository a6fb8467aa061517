"""Document weights that keep heavily duplicated text from dominating corpus statistics.

Each text's sketch is the smallest hashes of its five-word shingles (a bottom-k MinHash). Exact
duplicates have identical sketches and near duplicates share most hashes, so a text's cluster size is
estimated as the highest document frequency that more than half of its sketch hashes reach. Every
text is counted, but a large cluster has only about the total weight of a small one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    lit,
    shiftright,
    size,
    sort_array,
    transform,
    xxhash64,
)

from deskmetrics.llm.text import let, tokenize
from deskmetrics.operators.joins import lookup
from deskmetrics.sources.sinks import materialize

# Use integer weights so sums do not depend on aggregation order.
FULL_WEIGHT = 2**16
# A cluster is large if it holds more than 1/N of the texts, so there are fewer than N large ones.
MAX_LARGE_CLUSTERS = 2**16
_SHINGLE_WORDS = 5
# Large enough that, at 0.8 similarity, changed shingles almost never supply half of the sketch.
_SKETCH_SIZE = 31


def downweight_duplicates(docs: DataFrame) -> DataFrame:
    """Return each row's ``text`` with a ``weight`` that discounts large duplicate clusters.

    The weight is ``FULL_WEIGHT``, except in a large cluster, whose members split the total weight
    of a cluster at the size threshold. A shared footer or passage that is a small part of a text
    does not make it a member. Texts without words keep the full weight. Texts are shuffled only if
    large clusters have too many distinct members to broadcast.
    """
    size_threshold = max(docs.count() // MAX_LARGE_CLUSTERS, 1)
    texts = docs.select("text", xxhash64("text").alias("digest"))
    reduced_weight = ceil(FULL_WEIGHT * size_threshold / col("members")).alias("share")
    weights_df = materialize(
        _get_large_cluster_sizes(texts, size_threshold).select("digest", reduced_weight)
    )
    weight = coalesce("share", lit(FULL_WEIGHT)).alias("weight")
    return lookup(texts, weights_df, ["digest"]).select("text", weight)


def _get_large_cluster_sizes(texts: DataFrame, size_threshold: int) -> DataFrame:
    """Estimate cluster size (``members``) per ``digest``, keeping sizes above ``size_threshold``."""
    hashes = materialize(_build_minhash_sketches(texts)).select(
        "digest", "count", size("hashes").alias("size"), explode("hashes").alias("hash")
    )
    frequent_hashes = materialize(
        hashes.groupBy("hash")
        .agg(F.sum("count").alias("texts"))
        .filter(col("texts") > size_threshold)
    )
    frequencies_desc = sort_array(collect_list("texts"), asc=False)
    return (
        lookup(hashes, frequent_hashes, ["hash"])
        .filter(col("texts").isNotNull())
        .groupBy("digest", "size")
        .agg(get(frequencies_desc, shiftright("size", 1)).alias("members"))
        .filter(col("members").isNotNull())
    )


def _build_minhash_sketches(texts: DataFrame) -> DataFrame:
    """Return the smallest distinct shingle ``hashes`` and the row ``count`` for each ``digest``."""
    # The explode separates the lambdas from the sort, so the sort can use code generation.
    all_hashes = explode(array(let(tokenize("text"), _shingle_hashes))).alias("hashes")
    sketch = F.slice(array_distinct(sort_array("hashes")), 1, _SKETCH_SIZE).alias(
        "hashes"
    )
    return texts.select("digest", all_hashes).groupBy("digest", sketch).count()


def _shingle_hashes(words: Column) -> Column:
    """Hash every shingle. A non-empty word array shorter than a shingle counts as one shingle."""
    first_words = F.slice(words, 1, greatest(size(words) - _SHINGLE_WORDS + 1, lit(1)))
    return transform(
        first_words,
        lambda word, i: xxhash64(
            word, *(get(words, i + n) for n in range(1, _SHINGLE_WORDS))
        ),
    )
