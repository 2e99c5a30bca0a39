"""Incremental secret scanning across all versions of all files.

Blobs are deduplicated by SHA-256, so identical content across paths, commits or crawls has one
entry. A ledger records the rule versions each blob has been scanned with and their findings. Each
run scans only the (blob, rule version) pairs missing from the ledger, then joins all findings back
to every path.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postsieve.llm.arrays import slice_by_size
from postsieve.llm.shuffles import is_broadcastable, lookup_join
from postsieve.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    encode_utf8,
    with_computed_columns,
)
from postsieve.scratch import stashed
from postsieve.sources.files import Location

# The ledger stores only match offsets, never the secret values.
LEDGER_SCHEMA = (
    "blob binary, rule_versions array<string>, "
    "findings array<struct<rule_version: string, start: int, end: int>>"
)
_SCAN_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class Rule:
    """A secret detection rule, defined by an ASCII regex that is valid in both RE2 and Python.

    Matches are leftmost and non-overlapping. A match is dropped if its ``value`` group is shorter
    than ``min_value_length``.
    """

    kind: str
    pattern: str
    min_value_length: int = 0

    @cached_property
    def version(self) -> str:
        """Version derived from the rule definition, so editing a rule reruns only that rule."""
        definition = f"{self.min_value_length}:{self.pattern}".encode()
        return f"{self.kind}@{hashlib.sha256(definition).hexdigest()[:12]}"

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if (
                not self.min_value_length
                or len(match["value"]) >= self.min_value_length
            ):
                yield match.span()


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        min_value_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Rules for publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{0,20}PRIVATE KEY-----|(?:\s+[A-Za-z0-9+/=]{40,})*)",
    ),
    Rule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{50,})"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("jwt", r"\beyJ[\w-]{8,900}\.eyJ[\w-]{8,}(?:\.[\w-]+)?"),
    Rule("bearer", r"\bBearer [\w.~+/-]{24,}=*"),
    Rule("login", r"://[\w.%+-]+:[\w.%+!$&*=~-]+@"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    versions_df: DataFrame,
    ledger_folder: str,
    rules: Sequence[Rule] = RULES,
    path_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Incrementally scan ``text``, update the ledger and add a ``secrets`` column.

    ``secrets`` holds spans tagged with a ``kind``, sorted by start offset and then by rule.
    ``path_columns`` identify a file version (e.g. path and commit) and are used to salt the join
    for very common blobs.

    Null text is treated as an empty blob with no secrets. Long texts are not truncated. Duplicate
    rows get identical results, empty input produces empty output, and an existing ``secrets``
    column is overwritten. Ledger commits are atomic; concurrent runs at worst duplicate work.
    """
    ledger = Location(versions_df.sparkSession, ledger_folder)
    ledger.create()
    blobs_df = stashed(
        versions_df.groupBy(_content_hash().alias("blob")).agg(
            F.count("*").alias("uses")
        )
    )
    ledger_df = read_ledger(ledger)
    blob_count = blobs_df.count()
    if ledger.children() and 2 * blob_count < ledger_df.count():
        ledger_df = _prefilter_blobs(ledger_df, blobs_df)
    unscanned_df = stashed(_find_unscanned_pairs(blobs_df, ledger_df, rules))
    if unscanned_count := unscanned_df.count():
        contents_df = versions_df.select(_content_hash().alias("blob"), "text")
        if 2 * unscanned_count < blob_count:
            contents_df = _prefilter_blobs(contents_df, unscanned_df)
        ledger.commit(
            f"scan-{uuid.uuid4().hex}",
            _scan_blobs(contents_df, unscanned_df, rules).write.parquet,
        )
    blob_findings_df = blobs_df.join(
        _get_findings(read_ledger(ledger), rules), "blob", "left"
    )
    lookup_df = stashed(
        blob_findings_df.filter(F.col("secrets").isNotNull() | (F.col("uses") > 1))
    )
    joined_df = lookup_join(
        versions_df, lookup_df, {"blob": _content_hash()}, F.xxhash64(*path_columns)
    )
    return joined_df.withColumn("secrets", F.coalesce("secrets", F.array()))


def read_ledger(ledger: Location) -> DataFrame:
    """Read the ledger, which has one row per blob scan with the rule versions that scan applied."""
    return ledger.read(StructType.fromDDL(LEDGER_SCHEMA))


def _content_hash() -> Column:
    return F.unhex(F.sha2(encode_utf8("text"), 256))


def _prefilter_blobs(df: DataFrame, blobs_df: DataFrame) -> DataFrame:
    """Filter to ``blobs_df`` before any shuffle, if its keys are small enough to broadcast."""
    keys_df = blobs_df.select("blob")
    return (
        df.join(F.broadcast(keys_df), "blob", "semi")
        if is_broadcastable(keys_df)
        else df
    )


def _find_unscanned_pairs(
    blobs_df: DataFrame, ledger_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    scanned_df = ledger_df.groupBy("blob").agg(
        F.flatten(F.collect_set("rule_versions")).alias("seen")
    )
    current_versions = _string_array_literal(rule.version for rule in rules)
    pending_versions = F.array_except(current_versions, F.coalesce("seen", F.array()))
    pairs_df = blobs_df.join(scanned_df, "blob", "left").select(
        "blob", pending_versions.alias("rule_versions")
    )
    return pairs_df.filter(F.size("rule_versions") > 0)


def _scan_blobs(
    contents_df: DataFrame, unscanned_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Scan the pending (blob, rule version) pairs and return their ledger entries.

    Blobs are compressed before the shuffle, and each task shuffles a given blob at most once.
    """
    compressed_df = with_computed_columns(
        contents_df, _compress_texts, "packed binary, size long"
    ).drop("text")

    def scan_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for chunk in slice_by_size(batch["size"].to_numpy(), _SCAN_BATCH_BYTES):
                yield _build_ledger_entries(batch[chunk], rules)

    return map_batches(
        compressed_df.dropDuplicates(["blob"]).join(unscanned_df, "blob"),
        scan_batches,
        LEDGER_SCHEMA,
    )


def _compress_texts(texts: pa.Array) -> Columns:
    compress = zstandard.ZstdCompressor(level=1).compress
    return {
        "packed": list(map(compress, texts.to_pylist())),
        "size": pc.binary_length(texts),
    }


def _build_ledger_entries(batch: pa.RecordBatch, rules: Sequence[Rule]) -> Columns:
    """Build ledger entries, prefiltering with RE2 so only matching blobs are searched for spans."""
    contents = list(
        map(zstandard.ZstdDecompressor().decompress, batch["packed"].to_pylist())
    )
    content_array = pa.array(contents, pa.large_binary())
    pending_versions = batch["rule_versions"]
    findings = [[] for _ in contents]
    for rule in rules:
        for i in np.flatnonzero(pc.match_substring_regex(content_array, rule.pattern)):
            if rule.version in pending_versions[i].as_py():
                spans = rule.find(contents[i].decode(errors="replace"))
                findings[i].extend((rule.version, *span) for span in spans)
    return {
        "blob": batch["blob"],
        "rule_versions": pending_versions,
        "findings": findings,
    }


def _get_findings(ledger_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``blob, secrets`` for ``rules``, ignoring findings from other rules or versions."""
    rule_position = F.array_position(
        _string_array_literal(rule.version for rule in rules), F.col("rule_version")
    )
    findings_df = ledger_df.select("blob", F.inline("findings")).withColumn(
        "rule", rule_position.cast("int")
    )
    kinds = _string_array_literal(rule.kind for rule in rules)
    secrets = F.transform(
        F.sort_array(F.collect_set(F.struct("start", "rule", "end"))),
        lambda finding: F.struct(
            F.element_at(kinds, finding["rule"]).alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        ),
    )
    return (
        findings_df.filter(F.col("rule") > 0)
        .groupBy("blob")
        .agg(secrets.alias("secrets"))
    )


def _string_array_literal(values: Iterator[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")
