"""Advice for symbols that pass compliance: prompts and batch generation.

The default generator is a fixed template built in the JVM. A caller may pass any
Python function from prompt text to advice text (for example a client of a hosted
language model); it runs through ``mapInPandas`` on Arrow batches, and a failing call
yields NULL advice with the error text instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerscope.functions import rules

DISCLAIMER = ("This is automated research, not investment advice; consult a licensed "
              "financial adviser before making investment decisions.")
INTRO = ("You are a financial research assistant. Using the research context below, "
         "write short, balanced investment insights with the main risks.")


def _json_or_na(c: str) -> Column:
    return F.coalesce(F.to_json(F.col(c), {"ignoreNullFields": "false"}), F.lit("N/A"))


def _text_or_na(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("N/A"))


def prompt_text() -> Column:
    """Ten labelled fields in a fixed order; structs and lists as JSON; 'N/A' if missing."""
    news = F.when(F.col("headlines").isNotNull(), F.to_json(
        F.struct(F.col("headlines"), F.col("summaries"))))
    fields = [
        ("Symbol", _text_or_na(F.col("symbol"))),
        ("Market Data", _json_or_na("market_data")),
        ("News", F.coalesce(news, F.lit("N/A"))),
        ("Filings", _json_or_na("filings")),
        ("Feature Data", _json_or_na("feature_data")),
        ("Signal", _text_or_na(F.col("signal"))),
        ("Confidence", _text_or_na(F.col("confidence"))),
        ("Accuracy", _text_or_na(F.col("accuracy"))),
        ("Compliance", _text_or_na(F.col("compliance_status"))),
        ("Risk", _text_or_na(F.col("risk"))),
    ]
    parts = [F.lit(INTRO)] + [F.concat(F.lit(f"{label}: "), value) for label, value in fields]
    return F.concat_ws("\n", *parts)


def advice_prompts(decisions: DataFrame) -> DataFrame:
    """symbol, signal and prompt for each symbol whose compliance_status is PASS."""
    passing = decisions.where(F.col("compliance_status").eqNullSafe(F.lit("PASS")))
    return passing.select("symbol", "signal", prompt_text().alias("prompt"))


def template_advice(symbol: Column, signal: Column) -> Column:
    return F.concat(
        symbol, F.lit(": the model's current signal is "), F.coalesce(signal, F.lit("HOLD")),
        F.lit(". Review the trend, momentum and volatility figures above before acting, "
              "and size any position to your own risk tolerance. "), F.lit(DISCLAIMER))


ADVICE_SCHEMA = "symbol string, advice string, advice_source string, error string"


def generate_advice(prompts: DataFrame,
                    generator: Callable[[str], str] | None = None) -> DataFrame:
    """Advice per prompt row (symbol, signal, prompt).

    Without a generator: template text naming the symbol and signal, ending with an
    investment disclaimer (advice_source 'template'). With one: its output
    (advice_source 'generator'); a failed call gives NULL advice and the error.
    """
    if generator is None:
        return prompts.select(
            "symbol", template_advice(F.col("symbol"), F.col("signal")).alias("advice"),
            F.lit("template").alias("advice_source"), F.lit(None).cast("string").alias("error"))

    def run(batches):
        for pdf in batches:
            advice, errors = [], []
            for prompt in pdf["prompt"]:
                try:
                    advice.append(str(generator(prompt)))
                    errors.append(None)
                except Exception as exc:  # a failed call must not fail the batch
                    advice.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"symbol": pdf["symbol"], "advice": advice,
                                "advice_source": "generator", "error": errors})

    return prompts.select("symbol", "prompt").mapInPandas(run, ADVICE_SCHEMA)


def route_advice(decisions: DataFrame,
                 generator: Callable[[str], str] | None = None) -> DataFrame:
    """``decisions`` plus route, advice and advice_source; PASS is advised, the rest reviewed.

    With the built-in template both routes are column expressions over the same rows,
    so nothing upstream (forests included) is evaluated twice. With a caller's
    generator the rows are checkpointed first, the PASS route goes through the
    generator, and the two disjoint routes meet again in a union by name. Its advice gets
    the investment disclaimer at the end if it lacks it.
    """
    passed = F.col("compliance_status").eqNullSafe(F.lit("PASS"))
    route = rules.route("compliance_status")
    if generator is None:
        return decisions.withColumns({
            "route": route,
            "advice": F.when(passed, template_advice(F.col("symbol"), F.col("signal")))
                       .otherwise(F.lit(rules.REVIEW_ADVICE)),
            "advice_source": F.when(passed, F.lit("template")).otherwise(F.lit("review")),
        })
    rows = decisions.checkpoint()
    generated = generate_advice(advice_prompts(rows), generator).select(
        "symbol", "advice", "advice_source")
    text = F.rtrim("advice")
    generated = generated.withColumn("advice", F.when(text.endswith(DISCLAIMER), text).otherwise(
        F.concat(text, F.lit(" "), F.lit(DISCLAIMER))))
    advised = rows.where(passed).join(generated, "symbol", "left")
    reviewed = rows.where(~passed).withColumns({
        "advice": F.lit(rules.REVIEW_ADVICE), "advice_source": F.lit("review")})
    return advised.unionByName(reviewed).withColumn("route", route)
