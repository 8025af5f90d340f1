"""News briefings: build prompts, call a language model, and parse its responses into news items."""

import logging
import pkgutil
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.errors import ConfigurationError
from reelpulse.functions.display import format_count_with_commas, rate_text
from reelpulse.functions.text import (
    WHITESPACE_PATTERN,
    concat_text,
    strip,
    extract_word_set,
)
from reelpulse.operators.joins import lookup_join
from reelpulse.operators.ordering import first_per_group
from reelpulse.operators.trends import collect_ordered_list

BULLET = "•"

# Maximum number of entries from each list to include in the prompt.
PROMPT_VIDEOS_BY_VIEWS = 20
PROMPT_VIDEOS_BY_ENGAGEMENT = 10
PROMPT_KEYWORDS = 10

PROMPT_TEMPLATE = f"""Below is today's picture of one video niche. Tell its creators what is going on in it.

Most watched:
%s

Strongest audience response:
%s

Frequent title words: %s

Answer with 5 to 7 bullets and nothing else. Begin each with {BULLET} and keep it to two sentences:
name one development that these lists support, and say what a creator could make of it."""

LanguageModel = Callable[[str], str]

# Config key for the language model callable, given as ``package.module:function``.
MODEL_CONF_KEY = "spark.reelpulse.briefingModel"

_BOLD_HEADLINE_PATTERN = rf"(?s)\A\*\*(.+?)\*\*{WHITESPACE_PATTERN}*+[-—]?(.*)"
_SENTENCE_END_PATTERN = rf"(?<=\.){WHITESPACE_PATTERN}+"


def prompt_inputs(documents: DataFrame, *keys: str) -> DataFrame:
    """Format each document's top videos and keywords as text and build its ``prompt`` from them."""
    blocks = documents.select(
        *keys,
        _format_video_lines(
            F.slice("top_videos_by_views", 1, PROMPT_VIDEOS_BY_VIEWS),
            lambda video: concat_text(
                format_count_with_commas(F.coalesce(video["view_count"], F.lit(0))),
                " views",
            ),
        ).alias("views_block"),
        _format_video_lines(
            F.slice("top_videos_by_engagement", 1, PROMPT_VIDEOS_BY_ENGAGEMENT),
            lambda video: concat_text(
                rate_text(F.coalesce(video["engagement_rate"], F.lit(0.0))),
                " engagement",
            ),
        ).alias("engagement_block"),
        F.array_join(_prompt_keywords(), ", ", "").alias("keyword_line"),
    )
    return blocks.withColumn(
        "prompt",
        F.format_string(
            PROMPT_TEMPLATE, "views_block", "engagement_block", "keyword_line"
        ),
    )


def get_configured_model(spark: SparkSession) -> LanguageModel | None:
    """Load the language model set in the session config, or return None if it is unset."""
    name = spark.conf.get(MODEL_CONF_KEY, None)
    try:
        return pkgutil.resolve_name(name) if name else None
    except (ImportError, AttributeError, ValueError) as error:
        raise ConfigurationError(
            f"{MODEL_CONF_KEY} names {name}, which cannot be loaded."
        ) from error


def generate_briefings(prompts: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Replace each ``prompt`` with the model's ``text`` and a ``status``: ``written``, ``failed`` or ``no_model``.

    The model is called on the executors, one prompt at a time per task. Briefings are optional, so a
    missing model or a failed call produces empty text instead of failing the report.
    """
    if model is None:
        return prompts.selectExpr(
            "* EXCEPT (prompt)", "'' AS text", "'no_model' AS status"
        )

    def call_model(prompt: str) -> tuple[str, str]:
        try:
            return model(prompt).strip(), "written"
        except Exception:
            logging.getLogger(__name__).exception("The language model gave no briefing")
            return "", "failed"

    @F.pandas_udf("text STRING, status STRING")
    def call_model_udf(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(call_model, batch), columns=["text", "status"])

    # Prompts are small but model calls are slow, so partition by core count instead of data size.
    repartitioned = prompts.repartition(
        prompts.sparkSession.sparkContext.defaultParallelism
    )
    responses = repartitioned.withColumn(
        "answer", call_model_udf.asNondeterministic()("prompt")
    )
    return responses.selectExpr("* EXCEPT (prompt, answer)", "answer.*")


def parse_news_items(briefings: DataFrame, *keys: str) -> DataFrame:
    """Split each ``text`` into items with a ``position``, a ``headline`` and a ``body``.

    The items are the bullet lines, or all non-blank lines if there are no bullets. The headline is a
    leading ``**bold**`` phrase, falling back to the first sentence.
    """
    lines = briefings.select(*keys, F.split(strip(F.col("text")), r"\R").alias("lines"))
    bullets = lines.withColumn(
        "bullets",
        F.filter(
            "lines", lambda line: line.rlike(rf"\A{WHITESPACE_PATTERN}*+{BULLET}")
        ),
    )
    item_lines = F.when(F.size("bullets") > 0, F.col("bullets")).otherwise(
        F.filter("lines", lambda line: line.rlike(f"[^{WHITESPACE_PATTERN}]"))
    )
    items = bullets.select(
        *keys, F.posexplode(item_lines).alias("place", "line")
    ).withColumn("item", strip(F.regexp_replace("line", rf"\A{BULLET}+", "")))
    has_bold_headline = F.col("item").rlike(_BOLD_HEADLINE_PATTERN)
    sentences = F.split("item", _SENTENCE_END_PATTERN, 2)

    def extract_part(index: int) -> Column:
        captured = strip(F.regexp_extract("item", _BOLD_HEADLINE_PATTERN, index + 1))
        return F.when(has_bold_headline, captured).otherwise(
            F.coalesce(F.get(sentences, index), F.lit(""))
        )

    return items.select(
        *keys,
        F.expr("place + 1 AS position"),
        extract_part(0).alias("headline"),
        extract_part(1).alias("body"),
    )


def get_latest_briefings(briefings: DataFrame) -> DataFrame:
    """Return the latest briefing for each document."""
    return first_per_group(
        briefings, ["document_id"], "written_at DESC, briefing_id DESC"
    )


def get_news_by_document(documents: DataFrame, briefings: DataFrame) -> DataFrame:
    """Return a ``briefed`` flag and the latest briefing's ``text`` and ``items`` for each distinct document."""
    latest = get_latest_briefings(briefings).select("document_id", "text")
    items = collect_ordered_list(
        parse_news_items(latest, "document_id"), ["document_id"], "items"
    )
    return documents.join(
        latest.join(items, "document_id", "left"), "document_id", "left"
    ).selectExpr(
        "document_id",
        "text IS NOT NULL AS briefed",
        "coalesce(text, '') AS text",
        "coalesce(items, array()) AS items",
    )


def compute_keyword_coverage(briefings: DataFrame, documents: DataFrame) -> DataFrame:
    """Find the prompt keywords that each news item mentions as whole words."""
    keywords = documents.select(
        "document_id", _prompt_keywords().alias("keywords")
    ).distinct()
    items = parse_news_items(
        lookup_join(briefings, keywords, ["document_id"]),
        "briefing_id",
        "document_id",
        "keywords",
    )
    matched = F.array_intersect(
        extract_word_set(F.concat_ws(" ", "headline", "body")), "keywords"
    )
    return items.select(
        "briefing_id", "position", "document_id", matched.alias("matched_words")
    ).selectExpr("*", "size(matched_words) > 0 AS grounded")


def _prompt_keywords() -> Column:
    return F.expr(
        f"coalesce(slice(trending_keywords.word, 1, {PROMPT_KEYWORDS}), array())"
    )


def _format_video_lines(
    videos: Column, format_metric: Callable[[Column], Column]
) -> Column:
    def format_line(video: Column) -> Column:
        title, channel = (
            F.coalesce(video[name], F.lit("")) for name in ("title", "channel_title")
        )
        return concat_text(
            '- "', title, '" by ', channel, " (", format_metric(video), ")"
        )

    return F.concat_ws("\n", F.transform(videos, format_line))
