"""Incremental secret scanning over a collection's full history, scanning each blob once per rule version.

Every version of every document is a blob, addressed by the SHA-256 of its text. The ledger records the rule
versions each blob has been scanned with and their findings: offsets only, never the secret. A scan processes only
the (blob, rule version) pairs missing from the ledger, then joins the findings back to every location where the
blob occurs. Only built-in SQL functions are used.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylens.llm.spans import find_matches, span
from assaylens.llm.texts import sanitised_text
from assaylens.scale.lookup import Lookup
from assaylens.scale.workspace import materialize
from assaylens.sources.loads import LoadLog


@dataclass(frozen=True)
class SecretRule:
    """A detection rule: the leftmost non-overlapping matches of ``pattern`` that contain a match for ``check``."""

    kind: str
    pattern: str
    check: str = ""

    @property
    def version(self) -> str:
        """An identifier derived from the rule definition, so editing a rule triggers a rescan of every blob."""
        return f"{self.kind}@{hashlib.sha256(repr((self.pattern, self.check)).encode()).hexdigest()[:12]}"


# Values of six or more characters assigned to a credential-like name, cloud access key ids and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        check=r"""^[^:=]*[:=]\x20*+["']?+.{6}""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule(
        "jwt",
        r"eyJ(?<![A-Za-z0-9_-]eyJ)[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{16,}",
    ),
    SecretRule(
        "service_token",
        r"(?:gh[pousr]_|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{20,}",
        check="[0-9]",
    ),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}=*", check="[0-9]"),
    SecretRule("url_password", r"://[^\s:/@]{1,128}+:[^\s/@]{4,256}+@"),
)


@dataclass(frozen=True)
class SecretLedger:
    """The scan ledger stored under ``folder``. Each scan appends one load, which is visible only once complete."""

    spark: SparkSession
    folder: str

    def scan(
        self,
        versions_df: DataFrame,
        location_cols: Sequence[str] = ("doc_id",),
        rules: Sequence[SecretRule] = RULES,
    ) -> DataFrame:
        """Return ``location_cols``, ``blob_id`` and the ``spans`` found in ``text`` for each row of ``versions_df``.

        ``location_cols`` identify where a text occurs, such as a path and a revision. Their values may be null or
        duplicated. Null text is treated as the empty blob, which has no spans. Spans are sorted by start offset, then
        by rule order. Findings from other rules, or from earlier versions of these rules, are excluded.
        """
        texts_df = versions_df.select(
            F.struct(*location_cols).alias("location"),
            F.xxhash64(*location_cols).alias("copy"),
            F.unhex(F.sha2(sanitised_text(), 256)).alias("blob_id"),
            sanitised_text().alias("text"),
        )
        locations_df = materialize(texts_df.drop("text"))
        pending = Lookup.of(self._pending(locations_df, rules), ["blob_id", "copy"])
        if pending.row_count or not self._log.loads():
            unscanned_df = pending.attach(texts_df.drop("location"), salt_by=["copy"])
            self._log.append(
                _scan_blobs(unscanned_df, rules).dropDuplicates(["blob_id"])
            )

        findings_df = Lookup.of(self._findings(rules), ["blob_id"]).attach(
            locations_df, "left", salt_by=["copy"]
        )
        blob_id = F.lower(F.hex("blob_id")).alias("blob_id")
        return findings_df.select(
            "location.*", blob_id, F.coalesce("spans", F.array()).alias("spans")
        )

    def entries(self) -> DataFrame:
        """Return one row per blob scan: ``blob_id``, the ``rule_versions`` applied and their ``findings``."""
        return self._log.read()

    @property
    def _log(self) -> LoadLog:
        return LoadLog(self.spark, self.folder)

    def _pending(
        self, locations_df: DataFrame, rules: Sequence[SecretRule]
    ) -> DataFrame:
        """Return one copy of each blob that needs scanning, with the indices of its pending rules in ``due``."""
        blobs_df = locations_df.groupBy("blob_id").agg(F.min("copy").alias("copy"))
        pending_rules = F.lit(list(range(len(rules)))).cast("array<int>")
        if self._log.loads():
            scanned_df = (
                self.entries()
                .groupBy("blob_id")
                .agg(F.flatten(F.collect_list("rule_versions")).alias("seen"))
            )
            blobs_df = blobs_df.join(scanned_df, "blob_id", "left")
            pending_rules = F.filter(
                pending_rules,
                lambda i: ~F.array_contains(
                    "seen", _rule_versions(rules)[i]
                ).eqNullSafe(True),
            )
        return blobs_df.select("blob_id", "copy", pending_rules.alias("due")).where(
            F.size("due") > 0
        )

    def _findings(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the sorted spans that ``rules`` found in each blob, omitting blobs with no findings."""
        rule_index = (
            F.array_position(_rule_versions(rules), F.col("rule_version")) - 1
        ).cast("int")
        kind = F.get(
            F.lit([rule.kind for rule in rules]).cast("array<string>"), rule_index
        )
        spans = F.sort_array(
            F.collect_set(span(F.col("start"), F.col("end"), kind, rule_index))
        )
        current_findings_df = (
            self.entries()
            .select("blob_id", F.inline("findings"))
            .where(rule_index >= 0)
        )
        return current_findings_df.groupBy("blob_id").agg(spans.alias("spans"))


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return F.lit([rule.version for rule in rules]).cast("array<string>")


def _scan_blobs(blobs_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Apply each blob's pending rules and return the resulting ledger entries."""

    def apply_rule(rule_index: int, rule: SecretRule) -> Column:
        valid_matches = F.filter(
            find_matches("text", rule.pattern),
            lambda match: match.value.rlike(rule.check),
        )
        findings = F.transform(
            valid_matches,
            lambda match: F.struct(F.lit(rule.version), match.start, match.end),
        )
        return F.when(F.array_contains("due", rule_index), findings).otherwise(
            F.array()
        )

    all_findings = F.concat(
        F.array(),
        *[apply_rule(rule_index, rule) for rule_index, rule in enumerate(rules)],
    )
    return blobs_df.select(
        "blob_id",
        F.transform("due", lambda i: _rule_versions(rules)[i]).alias("rule_versions"),
        all_findings.cast(
            "array<struct<rule_version: string, start: int, end: int>>"
        ).alias("findings"),
    )
