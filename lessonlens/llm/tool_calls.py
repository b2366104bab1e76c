"""Link tool calls in conversations with their results, and write them as canonical JSON.

Calls and results meet in a join on conversation and identifier. A call may
need the results of others; its step is the longest row of calls it has to wait
for, so sorting by step and turn gives an order in which each call follows all
it needs. Arguments are parsed with their types and checked against the schema
of their tool. All of it is DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonlens.llm.common import stored

# How parsed JSON values name the types that a schema asks for.
KINDS = {
    "integer": r"^(BIGINT|DECIMAL\(\d+,0\))$",
    "number": r"^(BIGINT|DECIMAL|DOUBLE)",
    "boolean": "^BOOLEAN$",
    "string": "^STRING$",
    "object": "^OBJECT",
    "array": "^ARRAY",
}


def quoted(text: Column) -> Column:
    """A JSON string literal."""
    array = F.to_json(F.array(text))
    return F.substring(array, 2, F.length(array) - 2)


def fits(value: Column, kind: Column) -> Column:
    """Whether a parsed JSON value is of a schema type; types not listed take every value but null."""
    found = F.schema_of_variant(value)
    known = [F.when(kind == name, found.rlike(pattern)) for name, pattern in KINDS.items()]
    return F.coalesce(*known, found != "VOID", F.lit(False))


def steps(links: DataFrame) -> DataFrame:
    """(conv_id, call_id, step) of calls that need others; links: conv_id, call_id, needs, all of them known calls.

    Each round keeps the links to calls that wait themselves, so a call's step is
    the number of rounds it stays. Calls in a circle, or waiting for one, have no step.
    """
    waiting, size, rounds = stored(links.distinct(), "call-links"), -1, []
    while (left := waiting.count()) not in (0, size):
        calls = waiting.select("conv_id", "call_id").distinct()
        rounds.append(calls.withColumn("step", F.lit(len(rounds) + 1).cast("long")))
        size, blocked = left, calls.withColumnRenamed("call_id", "needs")
        waiting = stored(waiting.join(blocked, ["conv_id", "needs"], "left_semi").select("conv_id", "call_id", "needs"), "call-links")
    if not rounds:
        return waiting.select("conv_id", "call_id", F.lit(0).cast("long").alias("step"))
    circles = waiting.select("conv_id", "call_id").distinct().withColumn("circle", F.lit(True))
    last = reduce(DataFrame.unionByName, rounds).groupBy("conv_id", "call_id").agg(F.max("step").alias("step"))
    return last.join(circles, ["conv_id", "call_id"], "left").select(
        "conv_id", "call_id", F.when(F.col("circle").isNull(), F.col("step")).alias("step")
    )


def linked_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for each call, with its result and the call as canonical JSON.

    calls: conv_id, turn, call_id, name, arguments (a JSON object), needs (a
    call_id, a list of them, or null). results: conv_id, turn, call_id, text.
    schemas: name, parameter, type, required. ``problems`` lists missing, unknown
    and ill-typed parameters, arguments that are no object or repeat a key,
    unknown tools, needed calls that don't exist, and calls in a circle.
    ``message`` has its keys in order at every level, and null for a missing
    result. Full repeats of a call count once, the earliest of several results
    holds, and calls without conversation or identifier are left out. Other
    columns are ignored.
    """
    many = calls.schema["needs"].dataType.typeName() == "array"
    needs = F.coalesce("needs", F.array().cast("array<string>")) if many else F.array_compact(F.array("needs"))
    calls = (
        calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL")
        .select("conv_id", "turn", "call_id", "name", "arguments", F.array_sort(F.array_distinct(needs)).alias("needs"))
        .distinct()
    )
    wanted = calls.select("conv_id", "call_id", F.explode("needs").alias("needs"))
    known = calls.select("conv_id", F.col("call_id").alias("needs")).distinct()
    absent = wanted.join(known, ["conv_id", "needs"], "left_anti").groupBy("conv_id", "call_id")
    absent = absent.agg(F.array_sort(F.collect_set("needs")).alias("absent"))
    order = steps(wanted.join(known, ["conv_id", "needs"], "left_semi").select("conv_id", "call_id", "needs"))
    answers = results.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "text"))["text"].alias("result"))
    parameters = schemas.groupBy("name", "parameter").agg(F.max("type").alias("type"), F.max("required").alias("required"))
    tools = parameters.groupBy("name").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("parameter").isNotNull(), F.struct("parameter", "type")))).alias("types"),
        F.array_sort(F.collect_list(F.when(F.col("required"), F.col("parameter")))).alias("required"),
    )
    joined = (
        calls.withColumn("parsed", F.try_parse_json("arguments"))
        .withColumn("given", F.try_variant_get("parsed", "$", "map<string,variant>"))
        .join(answers, ["conv_id", "call_id"], "left")
        .join(order.withColumn("ordered", F.lit(True)), ["conv_id", "call_id"], "left")
        .join(absent, ["conv_id", "call_id"], "left")
        .join(tools, "name", "left")
        .withColumn("step", F.when(F.col("ordered"), F.col("step")).otherwise(0))
    )
    none = F.array().cast("array<string>")
    keys = F.array_sort(F.coalesce(F.map_keys("given"), none))

    def kind(parameter: Column) -> Column:
        return F.try_element_at("types", parameter)

    def listed(what: str, names: Column) -> Column:
        return F.coalesce(F.transform(names, lambda x: F.concat(F.lit(f"{what} "), x)), none)

    def noted(what: str, wrong: Column) -> Column:
        return F.when(wrong, F.array(F.lit(what))).otherwise(none)

    problems = F.concat(
        noted("unknown tool", F.col("types").isNull()),
        noted("no object", F.col("given").isNull()),
        noted("circle", F.col("step").isNull()),
        listed("needs absent", F.col("absent")),
        listed("missing", F.array_except("required", keys)),
        listed("unknown", F.when(F.col("types").isNotNull(), F.filter(keys, lambda p: kind(p).isNull()))),
        listed("ill-typed", F.filter(keys, lambda p: kind(p).isNotNull() & ~fits(F.try_element_at("given", p), kind(p)))),
    )

    def or_null(column: str) -> Column:
        return F.when(F.col(column).isNull(), "null").otherwise(quoted(F.col(column)))

    arguments = F.when(F.col("given").isNull(), "{}").otherwise(F.to_json("parsed"))
    message = F.concat(
        F.lit('{"arguments":'), arguments, F.lit(',"id":'), quoted(F.col("call_id").cast("string")), F.lit(',"name":'), or_null("name"),
        F.lit(',"result":'), or_null("result"), F.lit("}"),
    )
    return joined.select("conv_id", "step", "turn", "call_id", (F.size(problems) == 0).alias("valid"), problems.alias("problems"), message.alias("message"))
