"""Incrementally scan all file versions for secrets, scanning each distinct blob once per rule version.

Blobs are content-addressed by SHA-256 digest. A ledger records which rule versions have scanned each
blob, along with their findings. Each run scans only the (blob, rule version) pairs missing from the
ledger, appends them, and joins the findings back to every path that references the blob. Pending work
is computed from digests alone, so a run with little new content shuffles little text.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    element_at,
    expr,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from keepstep.llm.arrays import rebatch_by_bytes
from keepstep.llm.documents import TEXT_DIGEST
from keepstep.llm.storage import materialize
from keepstep.operators.frames import aggregate
from keepstep.sources.folders import Folder


@dataclass(frozen=True)
class SecretRule:
    """Detects leftmost, non-overlapping matches of `pattern` with at least `min_length` characters in group `value`.

    The pattern must be compatible with both Python's `re` and RE2, which is used to prefilter texts.
    """

    kind: str
    pattern: str
    value: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Fingerprint of the rule definition, so editing a rule triggers a rescan of every blob."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.value] or "") >= self.min_length
        ]


# Generic secret patterns: assignments to credential-like names, access key IDs and long hex strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,40}-----",
    ),
    # Match and then discard a JWT header with no payload and signature, to avoid rescanning it from each `eyJ`.
    SecretRule(
        "web_token",
        r"eyJ[A-Za-z0-9_-]{8,}(\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,})?",
        value=1,
    ),
    SecretRule(
        "service_token",
        r"(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    SecretRule("url_password", r"://[A-Za-z0-9._%+-]+:[^\s:/@]{3,}@"),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}=*"),
)

KEYS = ("path", "version")

_LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: int, stop: int>>"
_FINDINGS_TYPE = pa.list_(
    pa.struct({"rule": pa.string(), "start": pa.int32(), "stop": pa.int32()})
)


def scan_versions(
    versions_df: DataFrame,
    ledger_path: str,
    keys: Sequence[str] = KEYS,
    rules: Sequence[SecretRule] = GENERIC_RULES + FORMAT_RULES,
) -> DataFrame:
    """Update the ledger at `ledger_path` and return the secrets detected in each row's `text`.

    Returns one row per input row with its `keys` and `spans`, a list of (kind, start, stop) in code points,
    sorted by start and then by rule order. Findings from rule versions that are no longer in `rules`
    remain in the ledger but are not reported. The ledger stores only offsets, never secret values.

    Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Null and duplicate keys are
    passed through. Empty input produces an empty result.
    """
    spark = versions_df.sparkSession
    hashed_df = _with_blob_hashes(versions_df, keys)
    paths_df = materialize(hashed_df.drop("text"))
    scan = partial(_scan, {rule.version: rule for rule in rules})
    materialize(
        _fetch_unscanned_texts(hashed_df, paths_df, ledger_path, rules).mapInArrow(
            scan, _LEDGER_SCHEMA
        ),
        ledger_path,
        "append",
    )

    rule_versions = lit([rule.version for rule in rules])
    kinds = lit([rule.kind for rule in rules])
    ranked_findings = transform(
        "findings",
        lambda finding: struct(
            finding["start"].alias("start"),
            array_position(rule_versions, finding["rule"]).cast("int").alias("rank"),
            finding["stop"].alias("stop"),
        ),
    )
    spans = transform(
        sort_array(F.filter(ranked_findings, lambda finding: finding["rank"] > 0)),
        lambda finding: struct(
            element_at(kinds, finding["rank"]).alias("kind"),
            finding["start"].alias("start"),
            finding["stop"].alias("stop"),
        ),
    )
    # Materialize this side of the join so Spark can split the paths of a skewed blob across tasks.
    findings_df = materialize(
        read_ledger(spark, ledger_path)
        .where("size(findings) > 0")
        .select("blob", spans.alias("spans"))
    )
    return paths_df.join(findings_df, "blob", "left").select(
        "keys.*", coalesce("spans", array()).alias("spans")
    )


def find_unscanned_blobs(
    versions_df: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule],
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Return each distinct text that still needs scanning, with its pending rule versions."""
    hashed_df = _with_blob_hashes(versions_df, keys)
    return _fetch_unscanned_texts(hashed_df, hashed_df, ledger_path, rules)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Return one row per scanned blob, with the rule versions applied to it and their findings.

    Each stored row is self-contained, so interrupted or concurrent runs can leave missing or
    duplicate rows, but never incorrect ones.
    """
    existing_paths = [ledger_path] if Folder(spark, ledger_path).exists() else []
    merge_exprs = {
        name: f"array_distinct(flatten(collect_set({name})))"
        for name in ("rules", "findings")
    }
    return aggregate(
        spark.read.schema(_LEDGER_SCHEMA).parquet(*existing_paths),
        ["blob"],
        **merge_exprs,
    )


def _with_blob_hashes(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select each row's keys, key hash (`holder`), content digest (`blob`) and text."""
    return versions_df.select(
        struct(*keys).alias("keys"),
        xxhash64(*keys).alias("holder"),
        expr(TEXT_DIGEST).alias("blob"),
        coalesce("text", lit("")).alias("text"),
    )


def _fetch_unscanned_texts(
    hashed_df: DataFrame,
    paths_df: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule],
) -> DataFrame:
    """Fetch each pending blob's text from one row. Adding `holder` to the join key avoids skew on common blobs."""
    missing_rules = array_except(
        lit([rule.version for rule in rules]), coalesce("rules", array())
    )
    pending_df = materialize(
        aggregate(paths_df, ["blob"], holder="min(holder)")
        .join(read_ledger(paths_df.sparkSession, ledger_path), "blob", "left")
        .select("blob", "holder", missing_rules.alias("rules"))
        .where("size(rules) > 0")
    )
    texts_df = (
        hashed_df.drop("keys")
        .join(pending_df, ["blob", "holder"])
        .dropDuplicates(["blob", "holder"])
    )
    return texts_df.select("blob", "rules", make_valid_utf8("text").alias("text"))


def _scan(
    rules: dict[str, SecretRule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, 8 * 2**20):
        texts, pending_rules = batch["text"], batch["rules"]
        findings = [[] for _ in range(batch.num_rows)]
        for version, rule in rules.items():
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, rule.pattern)
            ).to_pylist():
                if version in pending_rules[row].as_py():
                    findings[row] += [
                        (version, *span) for span in rule.spans(texts[row].as_py())
                    ]
        yield batch.select(["blob", "rules"]).append_column(
            "findings", pa.array(findings, _FINDINGS_TYPE)
        )
