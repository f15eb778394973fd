"""Detect instruments whose histories duplicate the same feed.

A fingerprint (`mark`) is an hourly bar's time, open and close. Two instruments are linked if they
share enough fingerprints. A self-join on the fingerprint would be quadratic in the number of
copies of a feed, so it is avoided as follows:

* Instruments with identical sets of shared fingerprints form one `variant`, processed once.
* Two instruments with `a` and `b` fingerprints from a *core* set of size `c` share at least
  `a + b - c`. Those linked by this bound alone form a cluster (`family`), whose members are counted
  rather than compared pairwise. Copies of a feed form one cluster, whichever bars each is missing.
* Variants in different clusters are compared only if they share a fingerprint in both prefixes. A
  prefix excludes the variant's `min_shared - 1` most frequent fingerprints. Every linked pair has
  such a fingerprint, while a placeholder bar common to all instruments does not qualify (prefix
  filtering; Chaudhuri, Ganti and Kaushik, 2006).
* Fingerprints are packed into 64-bit bitmap words, so a comparison takes only a few bit counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.operators.graph import connected_components
from barledger.operators.joins import join_summary
from barledger.operators.keep_last import keep_last, keep_last_n
from barledger.operators.layout import repartition_for_parallelism
from barledger.operators.ordered import TIME_BLOCK
from barledger.storage.scratch import stage

_FINGERPRINT_COLUMNS = ["bar_time", "open_px", "close_px"]


def find_duplicate_series_groups(bars: DataFrame, min_shared: int = 10) -> DataFrame:
    """Return each linked instrument with its group ID, group size and number of direct links."""
    fingerprints = stage(_get_shared_fingerprints(bars))
    members = stage(_get_cluster_members(fingerprints, min_shared))
    links = stage(
        _twins_per_family(
            _find_cross_cluster_links(fingerprints, members, min_shared), members
        )
    )

    components = connected_components(
        links.selectExpr("family AS a", "other_family AS b")
    )
    grouped_members = members.join(
        components.toDF("family", "component"), "family", "left"
    ).selectExpr(
        "instrument", "variant", "family", "coalesce(component, family) AS component"
    )
    groups = grouped_members.groupBy("component").agg(
        expr("min(instrument) AS group_id"), expr("count(*) AS group_size")
    )
    intra_cluster_counts = members.groupBy("family").agg(
        expr("count(*) - 1 AS in_family")
    )
    cross_cluster_counts = links.groupBy("variant").agg(
        expr("sum(twins) AS outside_family")
    )
    for summary, join_key in (
        (groups, "component"),
        (intra_cluster_counts, "family"),
        (cross_cluster_counts, "variant"),
    ):
        grouped_members = join_summary(grouped_members, summary, [join_key], "left")
    return grouped_members.selectExpr(
        "instrument",
        "group_id",
        "group_size",
        "in_family + coalesce(outside_family, 0) AS direct_twins",
    ).filter("direct_twins > 0")


def _get_shared_fingerprints(bars: DataFrame) -> DataFrame:
    """Return each instrument's fingerprints that also occur in other instruments.

    The `mark` column encodes a fingerprint as its instrument count, bitmap word and bit.
    """
    non_flat_bars = bars.filter(
        "timeframe = '1h' AND bar_time IS NOT NULL AND open_px <> close_px"
    )
    fingerprints = non_flat_bars.selectExpr("instrument", *_FINGERPRINT_COLUMNS)
    # Number fingerprints within a representative instrument (`holder`), so that consecutive
    # shared bars fill whole bitmap words.
    over_clause = (
        f"OVER (PARTITION BY holder, block ORDER BY {', '.join(_FINGERPRINT_COLUMNS)})"
    )
    shared_fingerprints = (
        fingerprints.groupBy(*_FINGERPRINT_COLUMNS)
        .agg(expr("count(*) AS holders"), expr("min(xxhash64(instrument)) AS holder"))
        .filter("holders > 1")
        .selectExpr("*", f"{TIME_BLOCK} AS block")
        .selectExpr("*", f"row_number() {over_clause} AS slot")
        .selectExpr(
            *_FINGERPRINT_COLUMNS,
            """
            struct(holders, struct(holder, block, slot DIV 64 AS part) AS word,
                   shiftleft(1L, slot % 64) AS bit) AS mark
            """,
        )
    )
    return fingerprints.join(
        shared_fingerprints.hint("merge"), _FINGERPRINT_COLUMNS
    ).selectExpr("instrument", "mark")


def _get_cluster_members(held: DataFrame, min_shared: int) -> DataFrame:
    """Assign a variant, cluster and `cutoff` to each instrument with enough shared fingerprints.

    The cutoff is the last of the instrument's `min_shared` most frequent fingerprints. These also
    form a core, so every instrument has at least one. Among the cores it qualifies for, an
    instrument is assigned to the one with the most eligible instruments.
    """
    # Two order-independent 64-bit hashes identify a fingerprint set without collecting it.
    set_hash_expr = (
        "struct(bit_xor(xxhash64(1, mark)) AS high, bit_xor(xxhash64(2, mark)) AS low)"
    )
    most_frequent = stage(
        keep_last_n(held, ["instrument"], ["mark"], min_shared)
        .groupBy("instrument")
        .agg(
            expr(f"{set_hash_expr} AS family"),
            expr("min(mark) AS cutoff"),
            expr("count(*) AS marks"),
        )
        .filter(f"marks = {min_shared}")
    )
    candidates = stage(
        most_frequent.select("instrument", "family").union(
            _match_cluster_cores(held, min_shared)
        )
    )
    candidates_with_size = join_summary(
        candidates, candidates.groupBy("family").count(), ["family"]
    )
    return (
        keep_last(candidates_with_size, ["instrument"], ("count", "family"))
        .join(most_frequent.select("instrument", "cutoff"), "instrument")
        .join(
            held.groupBy("instrument").agg(expr(f"{set_hash_expr} AS variant")),
            "instrument",
        )
        .drop("count")
    )


def _match_cluster_cores(held: DataFrame, min_shared: int) -> DataFrame:
    """Match each instrument to every core it overlaps enough to join that core's cluster.

    All fingerprints with the same representative instrument form a core, which handles copies with
    many gaps. Each bitmap word is also a core, which handles copies of different lengths.
    """
    cores_expr = """explode(array(
        struct(word.holder AS high, 0L AS low), struct(word.holder AS high, xxhash64(word) AS low)
    )) AS family"""
    bitmaps = held.groupBy("instrument", "mark.word").agg(
        expr("bit_or(mark.bit) AS bits")
    )
    core_sizes = (
        bitmaps.groupBy("word")
        .agg(expr("bit_count(bit_or(bits)) AS marks"))
        .selectExpr("marks", cores_expr)
        .groupBy("family")
        .agg(expr("sum(marks) AS core_marks"))
    )
    core_overlaps = (
        bitmaps.selectExpr("instrument", "bits", cores_expr)
        .groupBy("instrument", "family")
        .agg(expr("sum(bit_count(bits)) AS marks"))
    )
    return (
        join_summary(core_overlaps, core_sizes, ["family"])
        .filter(f"2 * marks - core_marks >= {min_shared}")
        .select("instrument", "family")
    )


def _twins_per_family(links: DataFrame, members: DataFrame) -> DataFrame:
    """Count the instruments that each variant is linked to in each of the other clusters."""
    bidirectional_links = links.selectExpr("""
        stack(2, family, variant, other_family, other_variant,
                 other_family, other_variant, family, variant)
        AS (family, variant, other_family, other_variant)
    """)
    variant_sizes = members.groupBy(expr("variant AS other_variant")).count()
    return (
        join_summary(bidirectional_links, variant_sizes, ["other_variant"])
        .groupBy("family", "variant", "other_family")
        .agg(expr("sum(count) AS twins"))
    )


def _find_cross_cluster_links(
    held: DataFrame, members: DataFrame, min_shared: int
) -> DataFrame:
    bitmaps = stage(
        held.join(members, "instrument")
        .groupBy("mark.word", "family", "variant")
        .agg(
            expr("bit_or(mark.bit) AS bits"),
            expr("bit_or(if(mark <= cutoff, mark.bit, 0)) AS rare_bits"),
        )
    )
    other_bitmaps = bitmaps.toDF(
        "word", "other_family", "other_variant", "other_bits", "other_rare_bits"
    )
    prefixes = bitmaps.filter("rare_bits <> 0")
    other_prefixes = other_bitmaps.filter("other_rare_bits <> 0")
    clusters_by_word = other_prefixes.selectExpr("word", "other_family").distinct()
    pair_keys = ["family", "variant", "other_family", "other_variant"]
    candidate_pairs = (
        join_summary(repartition_for_parallelism(prefixes), clusters_by_word, ["word"])
        .filter("family < other_family")
        .join(other_prefixes, ["word", "other_family"])
        .filter("rare_bits & other_rare_bits <> 0")
        .selectExpr(*pair_keys)
        .distinct()
    )
    return (
        candidate_pairs.join(bitmaps, ["family", "variant"])
        .join(other_bitmaps, ["word", "other_family", "other_variant"])
        .groupBy(*pair_keys)
        .agg(expr("sum(bit_count(bits & other_bits)) AS shared"))
        .filter(f"shared >= {min_shared}")
    )
