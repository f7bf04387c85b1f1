"""Incremental secret scanning across all versions of all texts, with a ledger to avoid rescanning.

Texts are content-addressed: `blob` is the SHA-256 of the text. The ledger records which rule versions have been run on
which blobs, along with their findings. A run scans only the (blob, rule version) pairs missing from the ledger, then
joins the findings back to every row with that blob. Duplicates and unchanged versions are therefore scanned once, and
changing a rule reruns only that rule.

The implementation uses only Spark SQL. The ledger stores positions, never the secrets themselves.
"""

from __future__ import annotations

import codecs
import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from basketflow.llm.tasks import (
    is_broadcastable,
    materialize_for_lookup,
    unpack_row_struct,
)
from basketflow.operators.joins import skew_aware_join
from basketflow.sources.scratch import materialize_with_metrics
from basketflow.sources.store import Store

LEDGER_TABLE = "secret_ledger"

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports the leftmost, non-overlapping matches of the Java regex `pattern`.

    A match is reported only if its capture `group` has at least `min_length` characters. The pattern must not match
    the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}-{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus PEM private keys, JSON web tokens, prefixed service tokens and passwords in URLs.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "service_token", r"(?:gh[oprsu]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}"
    ),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)


def find_secrets(
    docs: DataFrame, store: Store | None = None, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Return every row of `docs` with the `spans` (kind, start, end) of the secrets in its `text`.

    Spans are zero-based, end-exclusive code point offsets, sorted by start and then by rule order. Null or empty text
    has no spans. Duplicate rows each get their spans. Other columns, such as a path or revision, pass through unchanged,
    but an existing `spans` column is replaced. The ledger is persisted in `store`, or lasts only for this run without one.
    """
    return unpack_row_struct(_with_spans(docs, store, rules), spans=col("spans"))


def redact_secrets(
    docs: DataFrame,
    store: Store | None = None,
    rules: Sequence[SecretRule] = RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each contiguous range of `text` covered by secrets with `mask`, preserving all rows and columns.

    Texts without secrets, including null and empty ones, are unchanged.
    """
    redacted_text = when(
        size("spans") > 0, _mask_spans(col("row.text"), col("spans"), mask)
    )
    return unpack_row_struct(
        _with_spans(docs, store, rules), text=coalesce(redacted_text, "row.text")
    )


def update_ledger(
    docs: DataFrame, store: Store, rules: Sequence[SecretRule] = RULES
) -> int:
    """Scan the (blob, rule version) pairs missing from the ledger, append them, and return the number of pairs.

    The append is a single atomic write, so an interrupted job adds nothing.
    """
    unscanned = _get_unscanned_blobs(
        docs.select(_blob_hash().alias("blob"), "text"), store, rules
    )
    matches = flatten(array(*map(_rule_matches, rules))).alias("matches")
    scans, metrics = materialize_with_metrics(
        unscanned.select("blob", "rule_versions", matches),
        pairs=F.sum(size("rule_versions")),
    )
    if metrics["pairs"] or not store.has(LEDGER_TABLE):
        store.append(
            LEDGER_TABLE,
            scans.drop("matches").join(_collect_findings(scans), "blob", "left"),
        )
    return metrics["pairs"] or 0


def _get_unscanned_blobs(
    texts: DataFrame, store: Store, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return one `text` per `blob` that has pending `rule_versions`.

    If the pending blobs are small enough to broadcast, already scanned texts are not shuffled.
    """
    required_versions = lit([rule.version for rule in rules])
    if not store.has(LEDGER_TABLE):
        return texts.dropDuplicates(["blob"]).withColumn(
            "rule_versions", required_versions
        )
    scanned = (
        store.read(LEDGER_TABLE)
        .groupBy("blob")
        .agg(flatten(collect_list("rule_versions")).alias("done"))
    )
    pending_versions = coalesce(
        array_except(required_versions, "done"), required_versions
    ).alias("rule_versions")
    pending = (
        texts.select("blob")
        .distinct()
        .join(scanned, "blob", "left")
        .select("blob", pending_versions)
    )
    pending, metrics = materialize_with_metrics(
        pending.where("size(rule_versions) > 0"),
        bytes=F.sum(96 + 64 * size(required_versions)),
    )
    if is_broadcastable(metrics["bytes"]):
        return texts.join(broadcast(pending), "blob").dropDuplicates(["blob"])
    return texts.dropDuplicates(["blob"]).join(pending, "blob")


def _with_spans(
    docs: DataFrame, store: Store | None, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return each input row as a `row` struct with its `spans`. The join's lookup side holds only blobs with findings."""
    store = store or Store.at(docs.sparkSession, None)
    update_ledger(docs, store, rules)
    rule_position = array_position(
        lit([rule.version for rule in rules]), col("rule_version")
    ).cast("int")
    findings = (
        store.read(LEDGER_TABLE)
        .select("blob", inline("findings"))
        .withColumn("rule", rule_position)
        .where("rule > 0")
    )
    kind = element_at(lit([rule.kind for rule in rules]), col("rule")).alias("kind")
    sorted_findings = sort_array(
        collect_set(struct("start", "rule", struct(kind, "start", "end").alias("span")))
    )
    spans_by_blob = findings.groupBy("blob").agg(sorted_findings["span"].alias("spans"))
    packed = docs.select(struct("*").alias("row"), _blob_hash().alias("blob"))
    joined = skew_aware_join(
        packed,
        materialize_for_lookup(spans_by_blob, 64.0 * size("spans")),
        "blob",
        "left",
    )
    return joined.select(
        "row", coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans")
    )


def _blob_hash() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256))


def _rule_matches(rule: SecretRule) -> Column:
    """For a pending rule, return each match's `length`, preceding `gap` and whether it meets `min_length` (`counts`).

    Spark cannot list match offsets, so they are derived from the text between matches, found by splitting on the pattern.
    """
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split("text", pattern).alias("before"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, rule.group).alias("value"),
    )
    matches = transform(
        F.filter(parts, lambda part: part["match"].isNotNull()),
        lambda part: struct(
            lit(rule.version).alias("rule_version"),
            length(part["before"]).alias("gap"),
            length(part["match"]).alias("length"),
            (length(part["value"]) >= rule.min_length).alias("counts"),
        ),
    )
    should_extract = array_contains("rule_versions", rule.version) & col("text").rlike(
        rule.pattern
    )
    return when(should_extract, matches).otherwise(array())


def _collect_findings(scans: DataFrame) -> DataFrame:
    """Return the `findings` of each blob that has any, computing offsets as a running sum of match gaps and lengths."""
    matches = scans.select("blob", posexplode("matches")).select("blob", "pos", "col.*")
    running_window = (
        Window.partitionBy("blob", "rule_version")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    valid_matches = matches.withColumn(
        "end", F.sum(col("gap") + col("length")).over(running_window)
    ).where("counts")
    finding = struct("rule_version", (col("end") - col("length")).alias("start"), "end")
    return valid_matches.groupBy("blob").agg(collect_list(finding).alias("findings"))


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace the ranges of `text` covered by `spans` with `mask`, merging overlapping and adjacent spans.

    With starts and ends sorted independently, uncovered text lies between each end and the next start, if that is later.
    The text is sliced as UTF-32, so seeking to an offset takes constant time regardless of the number of spans.
    """
    starts = array_append(sort_array(spans["start"]), length(text).cast("long") + 1)
    ends = array_prepend(sort_array(spans["end"]), lit(0).cast("long"))
    gaps = arrays_zip(ends.alias("since"), starts.alias("until"))
    gaps = F.filter(
        gaps, lambda gap, index: (gap["since"] < gap["until"]) | (index == 0)
    )

    def redact(utf32_bytes: Column) -> Column:
        def decode_gap(gap: Column) -> Column:
            byte_start = 4 * gap["since"] + 1
            byte_length = 4 * (gap["until"] - gap["since"])
            # The decoder strips a leading byte-order mark, so prepend one to preserve any in the text itself.
            bom = lit(codecs.BOM_UTF32_BE)
            return decode(
                concat(
                    bom,
                    substring(
                        utf32_bytes, byte_start.cast("int"), byte_length.cast("int")
                    ),
                ),
                "UTF-32",
            )

        return array_join(transform(gaps, decode_gap), mask)

    return transform(array(encode(text, "UTF-32")), redact)[0]
