"""I-Match fingerprints: hashes of a text's sorted distinct terms within a band of inverse document frequency.

After Chowdhury et al., "Collection statistics for fast duplicate document detection" (TOIS 2002), and Kołcz,
Chowdhury and Alspector, "Improved robustness of signature-based near-replica detection via lexicon randomization"
(KDD 2004). Very common and very rare terms are not in the lexicon, so filler and typing errors change nothing.
The first signature covers the whole lexicon. Each further one covers a random subset and survives the edits that
miss it. The subsets come in families that hold a half, a quarter and so on of the lexicon, so that texts of any
length have some that tolerate larger edits. All steps are built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirsad.functions.columns import evaluate_once, let, or_empty
from mirsad.llm.checkpoints import checkpoint, checkpoint_result
from mirsad.llm.columns import row_key, unpack_row, pack_row
from mirsad.operators.relational import broadcast_if_small

# Each family draws its subsets with its own bits of a term's 64-bit id.
FAMILIES = 4
SUBSETS_PER_FAMILY = 12

# Texts count as near copies if any one of so many keys agrees.
_NUM_NEAR_DUPLICATE_KEYS = 6


def _word_ids() -> Column:
    """The ids of the lower-cased runs of letters, marks and digits."""
    words = F.regexp_extract_all(
        F.lower(or_empty("text")), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.transform(words, lambda word: F.xxhash64(word))


def _near_duplicate_keys(words: Column) -> Column:
    """Keys that near copies mostly share, each from the least and the greatest hash of three words in a row.

    Either is a MinHash. One alone would also join texts that have no more than a phrase in common.
    """

    def key(shingles: Column, seed: int) -> Column:
        hashes = F.transform(shingles, lambda shingle: F.xxhash64(shingle, F.lit(seed)))
        return let(
            hashes, lambda values: F.xxhash64(F.array_min(values), F.array_max(values))
        )

    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0)))
    triples = F.transform(
        starts, lambda start: F.xxhash64(*(F.get(words, start + n) for n in range(3)))
    )
    return let(
        triples,
        lambda shingles: F.array(
            *(key(shingles, seed) for seed in range(_NUM_NEAR_DUPLICATE_KEYS))
        ),
    )


def _select_representatives(texts: DataFrame) -> DataFrame:
    """The ``digest`` of each text that sorts before all its near copies, if it has any."""
    firsts = (
        texts.withColumn("key", F.explode("keys"))
        .groupBy("key")
        .agg(F.min("digest").alias("digest"))
    )
    return (
        firsts.groupBy("digest")
        .count()
        .filter(F.col("count") == _NUM_NEAR_DUPLICATE_KEYS)
        .select("digest")
    )


def _document_frequencies(texts: DataFrame, total: int) -> DataFrame:
    """Each ``term`` with the ``count`` of the texts that have it, and its ``idf`` among ``total`` texts."""
    counts = texts.select(F.explode("terms").alias("term")).groupBy("term").count()
    return counts.withColumn("idf", F.log(total / F.col("count")))


def build_lexicon(
    docs: DataFrame, min_idf: float = 1.5, max_idf: float = 9.0
) -> DataFrame:
    """The ``term`` ids with ``ln(texts / texts with the term)`` in the band, counted over distinct texts.

    Against ``min_idf`` a group of near copies counts as one text too, or the terms of a text that is copied often
    would pass for filler. The term of a single text is never included. Beyond that, the lexicon does not grow with
    the corpus: it has at most ``exp(max_idf)`` times as many terms as the mean text.
    """

    def in_band() -> DataFrame:
        words = docs.select(_word_ids().alias("words"))
        described = words.select(
            F.xxhash64("words").alias("digest"),
            _near_duplicate_keys(F.col("words")).alias("keys"),
            F.array_distinct("words").alias("terms"),
        )
        texts = checkpoint(described.distinct(), "terms")
        groups = checkpoint(_select_representatives(texts), "groups")
        filler = _document_frequencies(
            texts.join(groups, "digest", "left_semi"), groups.count()
        ).filter(F.col("idf") < min_idf)
        recurring = _document_frequencies(texts, texts.count()).filter(
            (F.col("count") > 1) & (F.col("idf") <= max_idf)
        )
        return recurring.join(filler, "term", "left_anti").select("term")

    return checkpoint_result(docs.sparkSession, "lexicon", in_band)


def _family_signatures(terms: Column, family: int) -> Column:
    """Peel off a random half of the remaining terms again and again, and hash each half; null for an empty one."""

    def peel(state: Column, bit: Column) -> Column:
        half = F.filter(state["rest"], lambda term: F.getbit(term, bit) == 1)
        signature = let(
            half, lambda subset: F.when(F.size(subset) > 0, F.xxhash64(subset))
        )
        return F.struct(
            F.filter(state["rest"], lambda term: F.getbit(term, bit) == 0).alias(
                "rest"
            ),
            F.concat(state["signatures"], F.array(signature)).alias("signatures"),
        )

    bits = F.lit(
        list(range(family * SUBSETS_PER_FAMILY, (family + 1) * SUBSETS_PER_FAMILY))
    )
    start = F.struct(
        terms.alias("rest"), F.array().cast("array<long>").alias("signatures")
    )
    return F.aggregate(bits, start, peel)["signatures"]


def fingerprint(
    docs: DataFrame,
    lexicon: DataFrame,
    *,
    min_terms: int = 5,
    partitioned_by: Sequence[str] = (),
) -> DataFrame:
    """Each row with ``signatures``, an array of hashes, in place of its whole ``text``.

    Equal texts get equal signatures, and a null text those of an empty one. With fewer than ``min_terms`` terms in
    the lexicon, too little is known of a text, and all its own terms are signed instead. If it has no term at all,
    its first signature is the hash of the text itself. Repeated rows and null ids stay. If the rows are already
    partitioned by some columns, name them to save the shuffle that regroups the terms.
    """
    text_hash = F.xxhash64(or_empty("text")).alias("text_hash")
    keys = row_key(docs)["content"].alias("content"), text_hash, *partitioned_by
    terms = docs.select(
        *keys, pack_row(docs, "text"), F.array_distinct(_word_ids()).alias("own")
    )
    terms = terms.select("*", F.posexplode_outer("own").alias("place", "term"))
    # Only the first term of a text carries its row and own terms, and is kept for that even if the lexicon lacks it.
    is_first = F.coalesce(F.col("place") == 0, F.lit(True))
    terms = terms.withColumns(
        {name: F.when(is_first, F.col(name)) for name in ("row", "own")}
    )
    texts = (
        terms.join(
            broadcast_if_small(lexicon.toDF("known")),
            F.col("term") == F.col("known"),
            "left",
        )
        .filter(is_first | F.col("known").isNotNull())
        .groupBy("content", "text_hash", *partitioned_by)
        .agg(
            F.first("row", ignorenulls=True).alias("row"),
            F.count("row").alias("repeats"),
            F.first("own", ignorenulls=True).alias("own"),
            F.collect_set("known").alias("known"),
        )
        .withColumn(
            "terms",
            F.sort_array(
                F.when(F.size("known") >= min_terms, F.col("known")).otherwise(
                    F.col("own")
                )
            ),
        )
    )
    whole = F.when(F.size("terms") > 0, F.xxhash64("terms")).otherwise(
        F.col("text_hash")
    )
    signatures = F.concat(
        F.array(whole),
        *(_family_signatures(F.col("terms"), number) for number in range(FAMILIES)),
    )
    signed = texts.withColumn("signatures", evaluate_once(signatures))
    repeated = signed.withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))
    return unpack_row(repeated, *partitioned_by, "signatures")


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """An estimate, from 0 to 1, of the share of their lexicon terms that two texts have in common.

    It is 1 if their first signatures agree. Otherwise a share J leaves about ``-log2(1 - J)`` non-empty subsets of
    each family untouched, whatever the length of the texts.
    """

    def estimate(agreements: Column) -> Column:
        untouched = F.size(F.filter(agreements, lambda agrees: agrees))
        return F.when(agreements[0], 1.0).otherwise(
            1 - F.pow(0.5, untouched / FAMILIES)
        )

    return let(F.zip_with(left, right, lambda one, other: one == other), estimate)


def format_signatures(signatures: Column | str) -> Column:
    """The signatures in hexadecimal, joined by colons; an empty subset leaves its place empty."""
    return F.lower(
        F.array_join(
            F.transform(signatures, lambda signature: F.hex(signature)), ":", ""
        )
    )
