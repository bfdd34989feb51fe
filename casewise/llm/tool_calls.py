"""Linking tool calls in conversations with their results.

Calls and results meet by identifier in a hash join. Calls are put in an order in which
each follows those it needs, their arguments are checked against the tools' schemas, and
every call becomes one line of canonical JSON: sorted keys, no spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.llm.storage import stored

CALLS = "array<struct<id: string, name: string, arguments: variant, after: array<string>>>"


def read_calls(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, place, call_id, name, arguments, after): every call of the assistant's messages.

    ``calls`` holds a message's calls as a JSON array; what is not one has no calls, and
    neither has a call without an id. Of calls that repeat an id in a conversation, the
    first counts.
    """
    found = (messages.where("role = 'assistant' and calls is not null")
             .select("conv_id", "turn", F.posexplode(F.from_json("calls", CALLS)).alias("place", "call"))
             .where("call.id is not null and conv_id is not null")
             .select("conv_id", "turn", "place", F.col("call.id").alias("call_id"), "call.name", "call.arguments",
                     F.coalesce("call.after", F.array().cast("array<string>")).alias("after")))
    first = found.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "place")).alias("first"))
    return (found.join(first, ["conv_id", "call_id"])
            .where(F.struct("turn", "place").eqNullSafe(F.col("first"))).drop("first")
            .dropDuplicates(["conv_id", "call_id"]))


def argument_faults(name: Column, arguments: Column, schemas: dict[str, dict[str, tuple[str, bool]]]) -> Column:
    """What is wrong with a call's arguments: unknown tools, missing or mistyped parameters.

    ``schemas`` gives each tool's parameters as name: (VARIANT type such as STRING or BIGINT, required).
    """
    faults = F.when(~F.coalesce(name.isin(*schemas), F.lit(False)), F.array(F.lit("unknown tool")))
    for tool, parameters in schemas.items():
        checks = []
        for parameter, (kind, required) in parameters.items():
            kind_found = F.schema_of_variant(F.try_variant_get(arguments, f"$.{parameter}", "variant"))
            missing = kind_found.isNull() | (kind_found == "VOID")
            checks.append(F.when(missing, F.lit(f"missing {parameter}") if required else None)
                          .when(kind_found != kind, F.lit(f"{parameter} is not {kind}")))
        faults = faults.when(name == tool, F.array_compact(F.array(*checks)))
    return faults


def _levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): 0 for calls that need no other, else one more than the deepest needed.

    Each pass settles the calls whose needs are all settled. Calls in a cycle, or that
    need an unknown call, are never settled and are not returned.
    """
    needs = stored(calls.select("conv_id", "call_id", F.explode(F.array_distinct("after")).alias("needed")), "needs")
    settled = stored(calls.where(F.size("after") == 0).select("conv_id", "call_id", F.lit(0).alias("level")), "levels")
    while True:
        ready = (needs.join(settled.select("conv_id", F.col("call_id").alias("needed"), "level"),
                            ["conv_id", "needed"], "left")
                 .groupBy("conv_id", "call_id").agg(F.max("level").alias("deepest"), F.count("*").alias("needs"),
                                                    F.count("level").alias("met"))
                 .where("needs = met").select("conv_id", "call_id", (F.col("deepest") + 1).alias("level")))
        fresh = stored(ready.join(settled, ["conv_id", "call_id"], "left_anti"), "levels")
        if fresh.isEmpty():
            return settled
        settled = settled.unionByName(fresh)


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict[str, tuple[str, bool]]]) -> DataFrame:
    """Return one row per tool call: (conv_id, level, turn, place, call_id, faults, status, line).

    ``messages`` has (conv_id, turn, role, text, calls, call_id); a message of role ``tool`` is the
    result of the call it names, the first such message counting. Order by (conv_id, level,
    turn, place) for an order in which calls follow what they need; ``level`` is NULL for
    calls in a cycle or that need an unknown call. ``status`` is ``invalid`` with faults, else
    ``linked`` or ``unanswered``. ``line`` is the call with its result as canonical JSON. Rows
    without a conv_id are left out; other columns are ignored.
    """
    calls = stored(read_calls(messages), "calls")
    results = (messages.where("role = 'tool' and call_id is not null").groupBy("conv_id", "call_id")
               .agg(F.min_by(F.struct(F.col("text").alias("result")), "turn").alias("answer")))
    linked = (calls.join(results, ["conv_id", "call_id"], "left").join(_levels(calls), ["conv_id", "call_id"], "left")
              .withColumn("faults", argument_faults(F.col("name"), F.col("arguments"), schemas)))
    status = F.when(F.size("faults") > 0, "invalid").when(F.col("answer").isNull(), "unanswered").otherwise("linked")
    line = F.to_json(F.struct("arguments", F.col("call_id").alias("id"), "name", F.col("answer.result").alias("result")))
    return linked.select("conv_id", "level", "turn", "place", "call_id", "faults", status.alias("status"), line.alias("line"))
