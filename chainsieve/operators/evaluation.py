"""Back-testing filters and rankings against known exploits.

Every filter is a named Boolean Column over the labelled table. All filter
counts of a chain come out of one aggregation pass and are then unpivoted,
so adding filters adds columns to one scan, not scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from chainsieve.config import FALSE_NEGATIVE_CUTOFF, QUEUE_SIZE, RECALL_KS
from chainsieve.operators.joins import KEYS


def _ge(col: str, v: float) -> Column:
    return F.coalesce(F.col(col), F.lit(0)) >= F.lit(v)


def _flag(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(False))


K, M = 1_000, 1_000_000


def single_filters() -> list[tuple[str, Column]]:
    """The 38 single-feature filters, named as in the reports."""
    out = [("is_verified", _flag("is_verified")), ("is_erc20", _flag("is_erc20")),
           ("was_traded", _flag("was_traded"))]

    def series(name: str, col: str, thresholds: Sequence[tuple[str, float]]) -> None:
        out.extend((f"{name}>={label}", _ge(col, v)) for label, v in thresholds)

    def plain(*vs: int) -> list[tuple[str, float]]:
        return [(str(v), v) for v in vs]

    series("bytecode_len", "bytecode_len", plain(500, 2000, 5000, 10000))
    series("tx_count", "tx_count", plain(1, 5, 20, 100, 1000))
    series("opcode_diversity", "unique_byte_pairs", plain(180, 200, 220, 240))
    series("unique_callers", "unique_callers", plain(2, 5, 20, 100))
    series("avg_gas", "avg_gas", [("50k", 50 * K), ("100k", 100 * K)])
    series("distinct_tokens", "distinct_tokens", plain(1, 2, 5))
    series("token_transfers", "token_transfer_count", plain(1, 10, 100))
    series("total_transfer_in_usd", "total_tvl_usd",
           [("1k", K), ("10k", 10 * K), ("100k", 100 * K), ("1m", M)])
    series("historical_dex_factories", "factory_count", plain(1))
    series("historical_dex_pools", "pool_count", plain(1, 2))
    series("historical_dex_liquidity", "major_quote_liquidity_usd",
           [("1k", K), ("10k", 10 * K), ("100k", 100 * K)])
    return out


def combined_filters() -> list[tuple[str, Column]]:
    """The 31 AND/OR combinations, named as in the reports."""
    verified, erc20, traded = _flag("is_verified"), _flag("is_erc20"), _flag("was_traded")

    def tx(n): return _ge("tx_count", n)
    def callers(n): return _ge("unique_callers", n)
    def code(n): return _ge("bytecode_len", n)
    def tvl(n): return _ge("total_tvl_usd", n)
    def div(n): return _ge("unique_byte_pairs", n)
    def liq(n): return _ge("major_quote_liquidity_usd", n)

    return [
        ("verified&tx>=5", verified & tx(5)),
        ("verified&bytecode>=2k&opcode_diversity>=200", verified & code(2 * K) & div(200)),
        ("verified&tx>=5&callers>=2", verified & tx(5) & callers(2)),
        ("verified&(traded|tvl>=1k)", verified & (traded | tvl(K))),
        ("verified&callers>=5", verified & callers(5)),
        ("verified&tx>=5&callers>=5", verified & tx(5) & callers(5)),
        ("verified&tvl>=1k", verified & tvl(K)),
        ("verified&tx>=5&(traded|tvl>=1k)", verified & tx(5) & (traded | tvl(K))),
        ("verified&bytecode>=2k&tx>=5&callers>=5", verified & code(2 * K) & tx(5) & callers(5)),
        ("verified&callers>=5&(traded|tvl>=1k)", verified & callers(5) & (traded | tvl(K))),
        ("verified&tx>=5&tvl>=1k", verified & tx(5) & tvl(K)),
        ("verified&callers>=5&tvl>=1k", verified & callers(5) & tvl(K)),
        ("verified&erc20", verified & erc20),
        ("verified&traded", verified & traded),
        ("erc20&traded", erc20 & traded),
        ("erc20&tvl>=1k", erc20 & tvl(K)),
        ("erc20&traded&opcode_diversity>=200", erc20 & traded & div(200)),
        ("erc20&traded&bytecode>=2k", erc20 & traded & code(2 * K)),
        ("erc20&traded&tx>=5", erc20 & traded & tx(5)),
        ("erc20&traded&callers>=5", erc20 & traded & callers(5)),
        ("erc20&historical_dex_liquidity>=1k", erc20 & liq(K)),
        ("traded&historical_dex_liquidity>=1k", traded & liq(K)),
        ("verified&erc20&traded&historical_dex_liquidity>=1k", verified & erc20 & traded & liq(K)),
        ("traded&tvl>=1k", traded & tvl(K)),
        ("traded&tvl>=1k&tx>=5", traded & tvl(K) & tx(5)),
        ("verified&traded&tvl>=1k", verified & traded & tvl(K)),
        ("traded&tvl>=1k&callers>=5", traded & tvl(K) & callers(5)),
        ("erc20&traded&tvl>=1k", erc20 & traded & tvl(K)),
        ("erc20&traded&tvl>=1k&tx>=5", erc20 & traded & tvl(K) & tx(5)),
        ("verified&erc20&traded&tvl>=1k", verified & erc20 & traded & tvl(K)),
        ("erc20&traded&tvl>=1k&callers>=5", erc20 & traded & tvl(K) & callers(5)),
    ]


RECALL_COLUMNS = ["blockchain", "feature", "kind", "positive_hits", "positive_total", "recall",
                  "local_universe_hits", "local_universe_total", "local_pass_rate"]


def filter_recall(labelled: DataFrame, filters: Sequence[tuple[str, Column]], kind: str
                  ) -> DataFrame:
    """Per chain and filter: hits among positives and among all labelled rows."""
    pos = F.col("label") == 1
    aggs = [F.count_if(pos).alias("_pt"), F.count("*").alias("_ut")]
    for i, (_, pred) in enumerate(filters):
        aggs += [F.count_if(pos & pred).alias(f"_p{i}"), F.count_if(pred).alias(f"_u{i}")]
    counts = labelled.groupBy("blockchain").agg(*aggs)
    entries = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(f"_p{i}").alias("ph"),
                                 F.col(f"_u{i}").alias("uh"))
                        for i, (name, _) in enumerate(filters)])
    return (counts.select("blockchain", "_pt", "_ut", F.inline(entries))
            .select("blockchain", "feature", F.lit(kind).alias("kind"),
                    F.col("ph").alias("positive_hits"), F.col("_pt").alias("positive_total"),
                    F.try_divide(F.col("ph").cast("double"), F.col("_pt")).alias("recall"),
                    F.col("uh").alias("local_universe_hits"),
                    F.col("_ut").alias("local_universe_total"),
                    F.try_divide(F.col("uh").cast("double"), F.col("_ut")).alias("local_pass_rate")))


def single_filter_recall(labelled: DataFrame) -> DataFrame:
    return filter_recall(labelled, single_filters(), "single")


def combined_filter_recall(labelled: DataFrame) -> DataFrame:
    return filter_recall(labelled, combined_filters(), "intersection")


def filter_recall_report(labelled: DataFrame) -> DataFrame:
    """All 69 filters per chain with ``report_rank``: recall descending (NULL last),
    then universe hits ascending, then name."""
    both = filter_recall(labelled, single_filters() + combined_filters(), "_")
    kinds = {n: "single" for n, _ in single_filters()}
    kind = F.when(F.col("feature").isin(list(kinds)), F.lit("single")).otherwise(F.lit("intersection"))
    w = W.partitionBy("blockchain").orderBy(F.desc_nulls_last("recall"),
                                            F.asc("local_universe_hits"), F.asc("feature"))
    return (both.withColumn("kind", kind)
            .withColumn("report_rank", F.row_number().over(w).cast("int")))


def recall_report_records(report: DataFrame) -> DataFrame:
    """One nested record per chain: totals and the results in report order."""
    entry = F.struct("report_rank", "feature", "kind", "positive_hits", "recall",
                     "local_universe_hits", "local_pass_rate")
    return (report.groupBy(F.col("blockchain").alias("chain"))
            .agg(F.first("positive_total").alias("positive_total"),
                 F.first("local_universe_total").alias("local_universe_total"),
                 F.sort_array(F.collect_list(entry)).alias("results")))


def recall_at_k(ranked: DataFrame, labels: DataFrame, ks: Sequence[int] = RECALL_KS) -> DataFrame:
    """Share of all positives per chain (scored or not) ranked within the first k places."""
    top = ranked.where(F.col("rank") <= max(ks)).select(*KEYS, "rank")
    pos = labels.select(*KEYS).distinct().join(top, KEYS, "left")
    return (pos.withColumn("k", F.explode(F.array(*[F.lit(int(k)) for k in ks])))
            .groupBy("blockchain", "k")
            .agg(F.count_if(F.col("rank") <= F.col("k")).alias("hits"), F.count("*").alias("total"))
            .select("blockchain", "k", "hits", "total",
                    F.try_divide(F.col("hits").cast("double"), F.col("total")).alias("recall")))


def found_positives(ranked: DataFrame, labels: DataFrame, k: int = QUEUE_SIZE) -> DataFrame:
    """Rank and address of each positive inside the first ``k`` places."""
    return (ranked.where(F.col("rank") <= k)
            .join(labels.select(*KEYS).distinct(), KEYS, "left_semi")
            .select("blockchain", "rank", "address"))


def false_negatives(scored_labelled: DataFrame, cutoff: int = FALSE_NEGATIVE_CUTOFF) -> DataFrame:
    """Positives ranked past ``cutoff`` within the labelled table, by ``exploit_score``.

    The labelled table is a bounded sample, so a per-chain ranking window is safe.
    """
    w = W.partitionBy("blockchain").orderBy(F.desc_nulls_last("exploit_score"), F.asc("address"))
    return (scored_labelled.withColumn("rank", F.row_number().over(w).cast("int"))
            .where((F.col("label") == 1) & (F.col("rank") > cutoff))
            .select("blockchain", "rank", "address", F.col("exploit_score").alias("score"),
                    F.col("label").cast("int")))


def cohort_filters() -> list[tuple[str, Column]]:
    return [
        ("inflow_proxy", _flag("is_verified") & _flag("is_erc20") & _flag("was_traded")
         & _ge("total_tvl_usd", 1000)),
        ("liquidity_1k", _ge("major_quote_liquidity_usd", 1000)),
        ("liquidity_10k", _ge("major_quote_liquidity_usd", 10000)),
        ("any_pool", _ge("pool_count", 1)),
    ]


def cohort_recall(labelled: DataFrame) -> DataFrame:
    """Inflow proxy against pool liquidity, over all positives and over token positives."""
    pos = labelled.where(F.col("label") == 1)
    cohorts = F.array(F.lit("all_positives"),
                      F.when(_flag("is_erc20"), F.lit("erc20_positives")))
    long = pos.withColumn("cohort", F.explode(cohorts)).where(F.col("cohort").isNotNull())
    filters = cohort_filters()
    aggs = [F.count("*").alias("_t")] + [F.count_if(p).alias(f"_h{i}") for i, (_, p) in enumerate(filters)]
    counts = long.groupBy("blockchain", "cohort").agg(*aggs)
    all_cohorts = (labelled.select("blockchain").distinct()
                   .withColumn("cohort", F.explode(F.array(F.lit("all_positives"),
                                                           F.lit("erc20_positives")))))
    entries = F.array(*[F.struct(F.lit(n).alias("filter_name"),
                                 F.coalesce(F.col(f"_h{i}"), F.lit(0)).alias("hits"))
                        for i, (n, _) in enumerate(filters)])
    return (all_cohorts.join(counts, ["blockchain", "cohort"], "left")
            .select("blockchain", "cohort", F.coalesce("_t", F.lit(0)).alias("total"),
                    F.inline(entries))
            .select("blockchain", "cohort", "filter_name", F.col("hits").cast("long"),
                    F.col("total").cast("long"),
                    F.try_divide(F.col("hits").cast("double"), F.col("total")).alias("recall")))


# Headline filters: name, predicate as named in the recall report.
HEADLINE_FILTERS = [
    ("liquidity", "verified&erc20&traded&historical_dex_liquidity>=1k"),
    ("tight", "verified&bytecode>=2k&tx>=5&callers>=5"),
    ("middle", "verified&tx>=5&callers>=5"),
    ("broad", "verified&tx>=5"),
    ("inflow_proxy", "verified&erc20&traded&tvl>=1k"),
]


def filter_comparison(report: DataFrame, candidate_counts: DataFrame) -> DataFrame:
    """Each headline filter's recall beside its universe candidate count.

    ``candidate_counts`` holds ``(blockchain, filter_name, candidates)``.
    """
    spark = report.sparkSession
    heads = spark.createDataFrame(HEADLINE_FILTERS, "filter_name string, predicate string")
    r = report.select("blockchain", F.col("feature").alias("predicate"), "positive_hits",
                      "positive_total", "recall")
    return (r.join(F.broadcast(heads), "predicate")
            .join(candidate_counts, ["blockchain", "filter_name"], "left")
            .select("blockchain", "filter_name", "predicate", "positive_hits", "positive_total",
                    "recall", F.col("candidates").cast("long")))


def filter_recall_by_month(labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """Recall of each headline filter per chain and incident month.

    Shows whether a filter keeps catching recent exploits or only older ones.
    Positives of the labelled table take the month of their earliest incident
    from ``labels``; a positive without a date falls in a NULL month, so the
    months of a chain always add up to its positives. All filters come out
    of one aggregation pass over the positives.
    """
    preds = dict(combined_filters())
    heads = [(name, preds[pred]) for name, pred in HEADLINE_FILTERS]
    months = labels.select(*KEYS, F.trunc("incident_date", "month").alias("incident_month"))
    pos = labelled.where(F.col("label") == 1).join(months.dropDuplicates(KEYS), KEYS, "left")
    aggs = [F.count("*").alias("_t")] + [F.count_if(p).alias(f"_h{i}") for i, (_, p) in enumerate(heads)]
    entries = F.array(*[F.struct(F.lit(n).alias("filter_name"), F.col(f"_h{i}").alias("hits"))
                        for i, (n, _) in enumerate(heads)])
    return (pos.groupBy("blockchain", "incident_month").agg(*aggs)
            .select("blockchain", "incident_month", "_t", F.inline(entries))
            .select("blockchain", "incident_month", "filter_name", F.col("hits").cast("long"),
                    F.col("_t").cast("long").alias("total"),
                    F.try_divide(F.col("hits").cast("double"), F.col("_t")).alias("recall")))


def recommend_filter(comparison: DataFrame, lo: int = 30_000, hi: int = 100_000) -> DataFrame:
    """Per chain, the highest-recall headline filter with ``lo <= candidates <= hi``;
    ties go to fewer candidates, then the name."""
    w = W.partitionBy("blockchain").orderBy(F.desc_nulls_last("recall"), F.asc("candidates"),
                                            F.asc("filter_name"))
    return (comparison.where(F.col("candidates").between(lo, hi))
            .withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("blockchain", "filter_name", "recall", "candidates"))
