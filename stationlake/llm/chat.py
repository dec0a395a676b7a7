r"""Render conversations as training text with a loss mask, and parse them back.

Each turn is rendered as `<turn>role<text>content</turn>` followed by a newline. If a role or text
contains one of these three tags, it is escaped with a backslash after the `<`. A tag that is
already escaped gets one more backslash. All other content is left unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from stationlake.llm import spans
from stationlake.llm.corpus import with_expensive_column
from stationlake.llm.reply_trees import (
    to_reply_chains,
    select_best_paths,
    build_chain_links,
)

_OPEN = "<turn>"
_BODY = "<text>"
_CLOSE = "</turn>\n"
_TAG_LOOKAHEAD = r"(?=\\*+(?:/?turn|text)>)"


def _escape(text: Column) -> Column:
    return regexp_replace(text, f"<{_TAG_LOOKAHEAD}", r"<\\")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{_TAG_LOOKAHEAD}", "<")


def render_turns(
    turns: Column, trained_roles: Sequence[str] = ("assistant",)
) -> Column:
    """Render an array of (`role`, `text`) as a struct of formatted `text` and `loss_spans`.

    Each turn whose role is in `trained_roles` gets one span over its text, in code points.
    """

    def render_turn(turn: Column) -> Column:
        body = _escape(turn["text"])
        rendered = concat(
            lit(_OPEN), _escape(turn["role"]), lit(_BODY), body, lit(_CLOSE)
        )
        loss_length = when(turn["role"].isin(list(trained_roles)), length(body))
        return struct(rendered.alias("whole"), loss_length.alias("trained"))

    def build_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(_CLOSE)
        return struct((end - turn["trained"]).alias("start"), end.alias("end"))

    def assemble(rendered_turns: Column) -> Column:
        lengths = transform(rendered_turns["whole"], lambda text: length(text))
        body_spans = zip_with(
            rendered_turns,
            spans.prefix_scan(lengths, lambda acc, x: acc + x),
            build_loss_span,
        )
        return struct(
            array_join(rendered_turns["whole"], "").alias("text"),
            F.filter(body_spans, lambda span: span["start"].isNotNull()).alias(
                "loss_spans"
            ),
        )

    return spans.let(transform(turns, render_turn), assemble)


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into the array of (`role`, `text`) passed to `render_turns`."""

    def parse(turn: Column) -> Column:
        role = substring_index(turn, _BODY, 1)
        text = substring_index(turn, _BODY, -1)
        return struct(_unescape(role).alias("role"), _unescape(text).alias("text"))

    return transform(
        regexp_extract_all(formatted, lit(f"(?s){_OPEN}(.*?){_CLOSE}")), parse
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    texts = spans.with_slicer(
        formatted,
        lambda slice_text: transform(
            loss_spans, lambda span: _unescape(slice_text(span["start"], span["end"]))
        ),
    )
    return array_join(texts, "")


def _format_paths(paths: DataFrame, trained_roles: Sequence[str]) -> DataFrame:
    rendered = with_expensive_column(
        paths, "turns", render_turns(col("turns"), trained_roles)
    )
    return rendered.select("tree_id", "leaf_id", "rank", "score", "turns.*")


def format_trees(
    messages: DataFrame,
    per_tree: int = 1,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format the best paths of each reply tree as conversations with `text` and `loss_spans`.

    See `select_best_paths` for how nulls, ties and duplicate rows are handled. Extra columns are
    not read.
    """
    return _format_paths(select_best_paths(messages, per_tree), trained_roles)


def format_conversations(
    turns: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format flat conversations like `format_trees`. See `to_reply_chains` for the turn order."""
    paths = select_best_paths(to_reply_chains(turns), links=build_chain_links(turns))
    return _format_paths(paths, trained_roles)
