"""Split conversations into token-limited training windows with a loss mask.

Window boundaries are computed from prefix sums of per-turn token counts. Every window starts with
the conversation's system turn and recent history, and the mask covers each assistant message only
in the window where it first appears. Long conversations are first split into sections with a
bounded number of turns, so that no task has to hold an entire long conversation in memory.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from lodgemart.llm.arrays import between, bind, indexes, prefix_scan
from lodgemart.llm.chat_template import (
    TURN_END,
    escape,
    parse_turns,
    turn_header,
    unescape,
)
from lodgemart.llm.text import null_to_empty, words
from lodgemart.operators.joins import lookup_join
from lodgemart.operators.ordering import running_total
from lodgemart.sources.scratch import materialize_with_size

SYSTEM, ASSISTANT = "system", "assistant"


@dataclass(frozen=True)
class WindowBudget:
    """Limits on window size and repeated history, plus the per-turn markup overhead in tokens.

    A new window also starts after every ``section_turns`` turns of a conversation.
    """

    max_tokens: int = 1_024
    history_turns: int = 2
    history_tokens: int = 256
    markup_tokens: int = 4
    section_turns: int = 512

    def __post_init__(self):
        if min(self.max_tokens, self.section_turns) < 1 or self.history_turns < 0:
            raise ValueError(
                "A window needs room for a turn, and history cannot be negative."
            )


def format_conversations(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    token_count: Column | None = None,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per window.

    - ``formatted`` is the window's text and ``n_tokens`` its token count. Each turn contributes
      its word count, or ``token_count`` if given, plus the markup overhead.
    - The first ``n_repeated`` turns are context from earlier windows: the system turn, if the
      conversation starts with one, and as much history as fits. ``first_turn`` is the 0-based
      position of the first new turn in the conversation.
    - ``loss_spans`` locate the new assistant texts as 0-based, end-exclusive code point offsets.

    Turns are never truncated. A turn that does not fit alongside the system turn gets its own
    window, flagged ``over_budget``. Null roles and texts are treated as empty strings, and rows
    with a null ``conv_id`` form one conversation. Turns are ordered by ``turn`` (nulls last), then
    by role and text; duplicate rows are kept as separate turns. No other column is read.
    """
    text_tokens = (
        size(words("text")) if token_count is None else coalesce(token_count, lit(0))
    )
    turn = struct(
        isnull("turn").alias("unnumbered"),
        col("turn").alias("number"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
        (text_tokens.cast("bigint") + budget.markup_tokens).alias("tokens"),
    )
    sections = _collect_sections(turns.select("conv_id", turn.alias("turn")), budget)
    return _render_windows(_split_into_windows(sections, budget), budget)


def parse_new_turns(formatted: Column, n_repeated: Column) -> Column:
    """Parse the ``role`` and ``text`` of each new turn from a window's formatted text."""
    return F.filter(parse_turns(formatted), lambda _, index: index >= n_repeated)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the texts covered by a window's loss mask."""

    def extract_span_text(span: Column) -> Column:
        return unescape(
            substring(formatted, span["start"] + 1, span["stop"] - span["start"])
        )

    return transform(loss_spans, extract_span_text)


def _collect_sections(df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Collect the sorted ``turns`` of each section, of which the first ``carried`` are context.

    ``opening`` is true if the array starts with the conversation's first turn.
    """
    turn_counts = df.groupBy("conv_id").count()
    long_ids = materialize_with_size(
        turn_counts.filter(col("count") > budget.section_turns).select("conv_id")
    )
    turns = sort_array(collect_list("turn")).alias("turns")
    short_df = lookup_join(df, long_ids, ["conv_id"], "anti") if long_ids.rows else df
    section_defaults = {
        "section": lit(0).cast("bigint"),
        "carried": lit(0),
        "opening": lit(True),
    }
    short_sections = (
        short_df.groupBy("conv_id").agg(turns).withColumns(section_defaults)
    )
    if not long_ids.rows:
        return short_sections
    n_carried = count_if("carried").cast("int").alias("carried")
    return short_sections.unionByName(
        _assign_sections(lookup_join(df, long_ids, ["conv_id"], "semi"), budget)
        .groupBy("conv_id", "section")
        .agg(turns, n_carried, bool_or("opening").alias("opening"))
    )


def _assign_sections(df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn to its ``section`` and copy it to later ones that may need it as context."""
    with_row_ids = df.withColumn("copy", monotonically_increasing_id())
    position = col("preceding")
    last_position = col("total") - 1
    is_pinned = (position == 0) & (col("turn.role") == SYSTEM)
    last_use = when(is_pinned, last_position).otherwise(
        least(position + budget.history_turns, last_position)
    )
    first_section, last_section = (
        floor(index / budget.section_turns) for index in (position, last_use)
    )
    return (
        running_total(with_row_ids, ["conv_id"], ["turn", "copy"])
        .withColumn("section", explode(sequence(first_section, last_section)))
        .withColumns(
            {"carried": col("section") > first_section, "opening": position == 0}
        )
        .drop("copy", "preceding", "total")
    )


def _split_into_windows(sections: DataFrame, budget: WindowBudget) -> DataFrame:
    """Split each section into windows, each with its own ``turns`` array."""
    turns = col("turns")
    n_pinned = col("pinned")
    n_carried = col("carried")

    def count_tokens(start: Column, stop: Column) -> Column:
        return get("sums", stop) - get("sums", start)

    def fits_budget(start: Column, last: Column) -> Column:
        return (
            get("sums", n_pinned) + count_tokens(start, last + 1) <= budget.max_tokens
        )

    def start_window(first_new: Column) -> Column:
        """Start a window at turn ``first_new``, with ``since`` marking the start of its history."""
        valid_starts = F.filter(
            sequence(greatest(first_new - budget.history_turns, n_pinned), first_new),
            lambda start: (count_tokens(start, first_new) <= budget.history_tokens)
            & fits_budget(start, first_new),
        )
        history_start = coalesce(array_min(valid_starts), first_new)
        return array(struct(history_start.alias("since"), first_new.alias("first")))

    def assign_turn(windows: Column, turn_index: Column) -> Column:
        current = element_at(windows, -1)
        in_current_window = (turn_index <= current["first"]) | fits_budget(
            current["since"], turn_index
        )
        return when(in_current_window, windows).otherwise(
            concat(windows, start_window(turn_index))
        )

    def populate_windows(windows: Column) -> Column:
        def populate_window(window: Column, index: Column) -> Column:
            history_start = window["since"]
            first_new = window["first"]
            stop = coalesce(get(windows, index + 1)["first"], size(turns))
            is_continuation = (col("section") > 0) | (index > 0)
            first_turn = col("section") * budget.section_turns + first_new - n_carried
            return struct(
                when(is_continuation, first_turn).otherwise(0).alias("first_turn"),
                when(is_continuation, n_pinned + first_new - history_start)
                .otherwise(0)
                .alias("n_repeated"),
                (get("sums", n_pinned) + count_tokens(history_start, stop)).alias(
                    "n_tokens"
                ),
                concat(
                    F.slice(turns, 1, n_pinned), between(turns, history_start, stop)
                ).alias("turns"),
            )

        return transform(windows, populate_window)

    with_prefix_sums = sections.withColumns(
        {
            "sums": array_prepend(prefix_scan(turns["tokens"]), lit(0).cast("bigint")),
            "pinned": (col("opening") & (turns[0]["role"] == SYSTEM)).cast("int"),
        }
    )
    window_starts = aggregate(
        indexes(turns), start_window(greatest(n_carried, n_pinned)), assign_turn
    )
    return with_prefix_sums.select(
        "conv_id", inline(bind(window_starts, populate_windows))
    )


def _render_windows(windows: DataFrame, budget: WindowBudget) -> DataFrame:
    def render_turn(turn: Column, index: Column) -> Column:
        return struct(
            turn_header(turn["role"]).alias("header"),
            escape(turn["text"]).alias("body"),
            ((turn["role"] == ASSISTANT) & (index >= col("n_repeated"))).alias(
                "target"
            ),
        )

    def build_loss_span(part: Column, end_offset: Column) -> Column:
        stop = end_offset - len(TURN_END)
        start = stop - length(part["body"])
        return when(part["target"], struct(start.alias("start"), stop.alias("stop")))

    lines = transform(
        "parts", lambda part: concat(part["header"], part["body"], lit(TURN_END))
    )
    end_offsets = prefix_scan(transform("lines", lambda line: length(line)))
    return (
        windows.withColumn("parts", transform("turns", render_turn))
        .withColumn("lines", lines)
        .select(
            "conv_id",
            "first_turn",
            "n_repeated",
            "n_tokens",
            (col("n_tokens") > budget.max_tokens).alias("over_budget"),
            array_join("lines", "").alias("formatted"),
            array_compact(zip_with("parts", end_offsets, build_loss_span)).alias(
                "loss_spans"
            ),
        )
    )
