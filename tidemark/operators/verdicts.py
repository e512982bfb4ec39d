"""Reviewer responses to verdict rows, and the agreement gate.

Responses are JSON text of a message with content blocks; the verdict is the
input of the first ``tool_use`` block with the expected tool name.  Parsing
is ``from_json`` plus array higher-order functions: unreadable JSON, error
bodies and missing blocks fall back to a safe default instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON shape read from a response; numbers given as text are kept as text here.
RESPONSE_SCHEMA = (
    "content ARRAY<STRUCT<type: STRING, name: STRING, input: STRUCT<verdict: STRING, "
    "confidence: STRING, thesis: STRING, reason: STRING, risk_flags: ARRAY<STRING>>>>"
)

ENTRY_TOOL = "submit_verdict"
EXIT_TOOL = "submit_exit_verdict"
ENTRY_FALLBACK = ("UNCERTAIN", 0.0, "no verdict returned")
EXIT_FALLBACK = ("HOLD", 0.0, None)

# (quant action, reviewer verdict) -> (action, size modifier); every other pair is a SKIP.
GATE = {
    ("BUY", "CONFIRM"): ("BUY", 1.0),
    ("BUY", "UNCERTAIN"): ("BUY", 0.6),
    ("SELL", "CONFIRM"): ("SELL", 1.0),
}


def tool_input(response_json: Column, http_status: Column, tool: str) -> Column:
    """The input struct of the first matching tool block, NULL when unusable."""
    parsed = F.from_json(response_json, RESPONSE_SCHEMA)
    blocks = F.filter(parsed["content"],
                      lambda b: (b["type"] == "tool_use") & (b["name"] == tool))
    first = F.get(blocks, 0)
    return F.when(http_status == 200, first["input"])


def parse_entry_verdicts(decisions: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per decision id: verdict, confidence, thesis and risk flags of its newest
    entry review, or the fallback when there is none or it is unusable."""
    latest = (responses.filter((F.col("review_kind") == "entry") & F.col("decision_id").isNotNull())
              .groupBy("decision_id")
              .agg(F.max(F.struct("requested_at", "response_id", "http_status", "response_json"))
                   .alias("r")))
    inp = tool_input(F.col("r.response_json"), F.col("r.http_status"), ENTRY_TOOL)
    parsed = latest.select(F.col("decision_id").alias("id"), inp.alias("i"))
    verdict, confidence, thesis = ENTRY_FALLBACK
    usable = F.col("i").isNotNull()
    return (decisions.select("id").join(parsed, "id", "left").select(
        "id",
        F.when(usable, F.col("i.verdict")).otherwise(F.lit(verdict)).alias("verdict"),
        F.when(usable, F.coalesce(F.col("i.confidence").try_cast("double"), F.lit(0.0)))
        .otherwise(F.lit(confidence)).alias("confidence"),
        F.when(usable, F.col("i.thesis")).otherwise(F.lit(thesis)).alias("thesis"),
        F.when(usable, F.coalesce(F.col("i.risk_flags"), F.array().cast("array<string>")))
        .otherwise(F.array().cast("array<string>")).alias("risk_flags")))


def parse_exit_verdicts(responses: DataFrame) -> DataFrame:
    """One row per exit review: EXIT/HOLD verdict, confidence and reason (default HOLD 0.0)."""
    exits = responses.filter(F.col("review_kind") == "exit")
    inp = tool_input(F.col("response_json"), F.col("http_status"), EXIT_TOOL)
    verdict, confidence, reason = EXIT_FALLBACK
    usable = F.col("i").isNotNull()
    return exits.select("response_id", "ticker", "requested_at", inp.alias("i")).select(
        "response_id", "ticker",
        F.when(usable, F.col("i.verdict")).otherwise(F.lit(verdict)).alias("verdict"),
        F.when(usable, F.coalesce(F.col("i.confidence").try_cast("double"), F.lit(0.0)))
        .otherwise(F.lit(confidence)).alias("confidence"),
        F.when(usable, F.col("i.reason")).otherwise(F.lit(reason).cast("string")).alias("reason"),
        "requested_at")


def agreement_gate(df: DataFrame, verdict_col: str = "verdict") -> DataFrame:
    """Add ``action``, ``size_modifier`` and ``skip_reason`` from quant action and verdict.

    Matching is exact (case matters); every pair outside the gate table is a
    SKIP with reason ``quant=<action> llm=<verdict>``.
    """
    q, v = F.col("quant_action"), F.col(verdict_col)
    action = F.lit("SKIP")
    modifier = F.lit(0.0)
    for (qa, va), (act, mod) in reversed(list(GATE.items())):
        hit = (q == qa) & (v == va)
        action = F.when(hit, F.lit(act)).otherwise(action)
        modifier = F.when(hit, F.lit(mod)).otherwise(modifier)
    skip = F.concat(F.lit("quant="), F.coalesce(q, F.lit("None")), F.lit(" llm="),
                    F.coalesce(v, F.lit("None")))
    return (df.withColumn("action", F.coalesce(action, F.lit("SKIP")))
            .withColumn("size_modifier", F.coalesce(modifier, F.lit(0.0)).cast("double"))
            .withColumn("skip_reason", F.when(F.col("action") == "SKIP", skip)))


def gate_summary(gated: DataFrame) -> DataFrame:
    """One row: decisions confirmed for execution (BUY or SELL) and decisions skipped."""
    act = F.col("action")
    return gated.agg(F.sum(F.when(act.isin("BUY", "SELL"), 1).otherwise(0)).cast("bigint")
                     .alias("confirmed"),
                     F.sum(F.when(act == "SKIP", 1).otherwise(0)).cast("bigint").alias("skipped"))
