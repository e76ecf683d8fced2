"""A Bloom filter that prefilters a large table before it is shuffled for a join with a small key set."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get

from keepstep.model.vocabulary import ROW_KEY
from keepstep.operators.frames import aggregate, matching, union_all
from keepstep.sources.scratch import materialize

_KEYS_PER_WORD = 4
# Once the filter reaches this cap, the false positive rate rises, but there are still no false negatives.
_MAX_WORDS = 2**20
_BLOOM_MASK = " | ".join(
    f"shiftleft(1L, shiftright(hash(business_key), {shift}))" for shift in (0, 6, 12)
)


def build_key_bloom_filter(keys: DataFrame) -> Column:
    """Return a predicate that matches every `business_key` in `keys`. An exact join must follow to drop false positives."""
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index = f"int(pmod(xxhash64(business_key), {num_words}))"
    zero_words = keys.sparkSession.range(num_words, numPartitions=1).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    bit_masks = union_all(
        zero_words, keys.selectExpr(f"{word_index} AS word", f"{_BLOOM_MASK} AS bits")
    )
    words = aggregate(bit_masks, ["word"], bits="bit_or(bits)")
    bloom_filter = materialize(
        words.selectExpr("sort_array(collect_list(struct(word, bits))).bits AS words")
    )
    return get(bloom_filter.scalar(), expr(word_index)).bitwiseAND(
        expr(_BLOOM_MASK)
    ) == expr(_BLOOM_MASK)


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Materialize and return exactly the rows that match the given keys."""
    return materialize(
        matching(rows.where(build_key_bloom_filter(keys)), keys, ROW_KEY)
    )
