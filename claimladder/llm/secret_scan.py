"""Incrementally scan all file versions for secrets, applying each rule to each distinct text only once across runs.

Each text is a blob, content-addressed by its SHA-256 hash. The ledger is a Parquet directory that records which rule
versions have run on which blobs, along with the match offsets; it stores no text or secrets. A scan processes only the
missing (blob, rule) pairs, appends the results, and joins the findings back to all rows with the same text. Ledger rows
are independently valid, so interrupted or repeated scans are safe. Only built-in Spark functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimladder.llm.documents import text_or_empty
from claimladder.llm.secret_rules import RULES, Rule
from claimladder.operators.joins import fits_broadcast, lookup_join, prune_lookup
from claimladder.sources import files
from claimladder.sources.scratch import materialized, scratch_folder, hash_row_position

_LEDGER_SCHEMA = "blob binary, rules array<long>, findings array<struct<rule: long, start: long, end: long>>"


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger: one row per blob and scan, with the applied rule versions (`rules`) and their `findings`."""
    if not files.exists(spark, ledger_path):
        return spark.range(0).selectExpr(
            f"inline(array(from_json('{{}}', '{_LEDGER_SCHEMA}')))"
        )
    return spark.read.schema(_LEDGER_SCHEMA).parquet(files.literal(ledger_path))


def _blob_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("blob")


def _match_lengths(rule: Rule) -> Column:
    """Return each match's end offset relative to the previous match's end, and its finding length, in code points."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def measure_match(part: Column, index: Column) -> Column:
        span = part["match" if rule.spans_match else "secret"]
        return F.struct(
            F.lit(rule.version).cast("long").alias("rule"),
            index.alias("number"),
            (F.length(part["gap"]) + F.length(part["match"])).alias("advance"),
            F.when(F.length(part["secret"]) >= rule.min_length, F.length(span)).alias(
                "length"
            ),
        )

    should_scan = (
        F.array_contains("rules", rule.version)
        & text.contains(rule.keyword)
        & text.rlike(rule.pattern)
    )
    return F.when(should_scan, F.transform(parts, measure_match)).otherwise(F.array())


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob's `text` with the pending rule versions in its `rules` column and return ledger rows."""
    matches = blobs.select(
        "blob", "rules", F.inline_outer(F.concat(*map(_match_lengths, rules)))
    )
    cumulative_window = (
        Window.partitionBy("blob", "rule")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    finding = F.struct("rule", (F.col("end") - F.col("length")).alias("start"), "end")
    return (
        matches.withColumn("end", F.sum("advance").over(cumulative_window))
        .groupBy("blob", "rules")
        .agg(
            F.collect_list(F.when(F.col("length").isNotNull(), finding)).alias(
                "findings"
            )
        )
    )


def _find_unscanned_blobs(
    blobs: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    scanned_blobs = ledger.groupBy("blob").agg(
        F.flatten(F.collect_set("rules")).alias("seen")
    )
    rule_versions = F.array(*(F.lit(rule.version).cast("long") for rule in rules))
    return (
        blobs.distinct()
        .join(scanned_blobs, "blob", "left")
        .select(
            "blob",
            F.array_except(rule_versions, F.coalesce("seen", F.array())).alias("rules"),
        )
        .filter(F.size("rules") > 0)
    )


def _get_current_findings(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each blob's findings for the given rules, sorted by start offset and then by rule order."""
    rule_versions = F.array(*(F.lit(rule.version).cast("long") for rule in rules))
    rule_kinds = F.array(*(F.lit(rule.kind) for rule in rules))

    def resolve_kind(finding: Column) -> Column:
        kind = F.element_at(rule_kinds, finding["place"].cast("int"))
        return F.struct(
            kind.alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        )

    return (
        ledger.select("blob", F.inline("findings"))
        .withColumn("place", F.array_position(rule_versions, F.col("rule")))
        .filter("place > 0")
        .groupBy("blob")
        .agg(
            F.transform(
                F.sort_array(F.collect_set(F.struct("start", "place", "end"))),
                resolve_kind,
            ).alias("findings")
        )
    )


def scan_secrets(
    file_versions: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Replace each row's `text` with its content hash (`blob`) and its `findings`, and update the ledger.

    Each row is one version of a file, identified by its other columns. A finding has a `kind`, a `start` and an
    exclusive `end` in code points. Findings from different rules may overlap; they are sorted by start offset, then by
    the rule's first position in `rules`. Duplicate rules run once. If `ledger_path` is omitted, a temporary ledger is
    used for this scan only. If the input hashes can be broadcast, only the matching ledger rows are shuffled.

    Null text is treated as empty and has no findings. Long texts are never truncated. Duplicate rows are preserved,
    each with its findings. Empty input returns an empty result. Other columns pass through, including nulls, except
    that existing `blob` and `findings` columns are overwritten.
    """
    if not rules:
        raise ValueError("A scan needs at least one rule.")
    spark = file_versions.sparkSession
    rules = list(dict.fromkeys(rules))
    ledger_path = ledger_path or files.unique_path(scratch_folder(spark), "ledger-")
    file_versions = file_versions.drop("blob", "findings")
    file_hashes = materialized(
        file_versions.select(
            F.struct("*").withField("text", F.lit(False)).alias("path"), _blob_hash()
        )
    )

    def read_pruned_ledger() -> DataFrame:
        return prune_lookup(read_ledger(spark, ledger_path), file_hashes, "blob")

    unscanned = materialized(
        _find_unscanned_blobs(file_hashes.select("blob"), read_pruned_ledger(), rules)
    )
    texts = file_versions.select(_blob_hash(), text_or_empty().alias("text"))
    if fits_broadcast(unscanned):
        texts = texts.join(F.broadcast(unscanned), "blob", "left_semi")
    _scan_blobs(
        texts.dropDuplicates(["blob"]).join(unscanned, "blob"), rules
    ).write.mode("append").parquet(ledger_path)

    salted = file_hashes.withColumn("spread", hash_row_position())
    return (
        lookup_join(
            salted,
            _get_current_findings(read_pruned_ledger(), rules),
            ["blob"],
            ["spread"],
        )
        .select(
            "path.*",
            F.lower(F.hex("blob")).alias("blob"),
            F.coalesce("findings", F.array()).alias("findings"),
        )
        .drop("text")
    )
