"""Format conversations as training windows within a token budget, using only built-in functions.

A prefix sum of token counts gives each turn its offset in the conversation. A window is a range of
offsets aligned to turn boundaries. It starts with the conversation's system turn, repeats as much
preceding history as allowed, and adds new turns while they fit. The loss mask covers only new
assistant turns, so each contributes to the loss exactly once.

Long conversations are split into *sections* of a few dozen budgets, which are windowed independently.
Each section includes a copy of its preceding history, so a split only results in one shorter window.

Texts are read once and shuffled once, by conversation. Skewed conversations (hot keys) produce the same
windows by a separate path: prefix sums are computed in slices, and sections are distributed across tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    first,
    greatest,
    least,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from ringledger.functions.measures import quotient
from ringledger.llm.columns import estimate_token_count, to_valid_text
from ringledger.operators.joins import join_lookup
from ringledger.operators.ordering import SUM, Running
from ringledger.operators.skew import find_hot_keys
from ringledger.session import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Per-turn overhead: the two markers, the role, and the newlines after the role and the turn.
TEMPLATE_TOKENS = 5

_MAX_TURN = 2**63 - 1
_PREFIX_LENGTH = 64
_TIEBREAK_COLUMNS = ("role", "opening", "text_hash")
_BUDGETS_PER_SECTION = 32
_SPANS_SCHEMA = "array<struct<history: long, start: long, end: long, limit: long>>"


def escape(text: Column) -> Column:
    """Escape turn markers by inserting a backslash into every ``<|``, including already escaped ones."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _turn_struct(start: Column) -> Column:
    """Build a turn struct that sorts by token offset. Percent-encoding keeps markers and newlines out of the role."""
    return struct(
        start.cast("long").alias("start"),
        "tokens",
        (col("role") == "assistant").alias("is_target"),
        concat(lit(TURN_START), url_encode("role"), lit("\n")).alias("head"),
        escape(col("text")).alias("body"),
    )


def _as_system_turn() -> Column:
    return when(col("role") == "system", _turn_struct(lit(0)))


def _with_tiebreakers(turns: DataFrame) -> DataFrame:
    """Add a text prefix and hash as compact tiebreakers for turns with the same number and role."""
    return turns.withColumns(
        {"opening": left("text", lit(_PREFIX_LENGTH)), "text_hash": xxhash64("text")}
    )


def _add_token_offsets(turns: DataFrame) -> DataFrame:
    """Add each turn's token offset (``before``) and the ``system`` turn, processing each conversation in one task."""
    conv_window = Window.partitionBy("conv_id").orderBy("turn", *_TIEBREAK_COLUMNS)
    token_offset = F.sum("tokens").over(
        conv_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    system_turn = first(_as_system_turn()).over(conv_window)
    return _with_tiebreakers(turns.repartition("conv_id")).withColumns(
        {"before": token_offset, "system": system_turn}
    )


def _add_token_offsets_skewed(turns: DataFrame) -> DataFrame:
    """Like :func:`_add_token_offsets`, for skewed conversations. Row IDs let duplicate rows be split across slices."""
    key_columns = {"key": struct("conv_id"), "row": monotonically_increasing_id()}
    keyed_turns = materialize(_with_tiebreakers(turns).withColumns(key_columns))
    prefix_sum = Running(
        "before", SUM, col("tokens"), col("turn"), ties=(*_TIEBREAK_COLUMNS, "row")
    )
    system_turns = keyed_turns.groupBy("key").agg(
        min_by(_as_system_turn(), struct("turn", *_TIEBREAK_COLUMNS)).alias("system")
    )
    return join_lookup(
        prefix_sum.over_skewed_keys(keyed_turns, ["key"]),
        materialize(system_turns),
        ["key"],
        "row",
    )


def _build_sections(turns: DataFrame, section_tokens: int, history: int) -> DataFrame:
    """Return one row per section with its ``turns``, including preceding history, and the ``system`` turn."""

    def group_by_section(turns_with_offsets: DataFrame) -> DataFrame:
        start = coalesce("before", lit(0))
        section_ids = sequence(
            quotient(start, section_tokens), quotient(start + history, section_tokens)
        )
        system_turn = when((start == 0) | (col("section") > 0), col("system"))
        return (
            turns_with_offsets.withColumn("section", explode(section_ids))
            .select(
                "conv_id",
                "section",
                _turn_struct(start).alias("turn"),
                system_turn.alias("system"),
            )
            .groupBy("conv_id", "section")
            .agg(
                sort_array(collect_list("turn")).alias("turns"),
                first("system", True).alias("system"),
            )
        )

    is_hot_key = find_hot_keys(turns, ["conv_id"])
    if is_hot_key is None:
        return group_by_section(_add_token_offsets(turns))
    return group_by_section(_add_token_offsets(turns.filter(~is_hot_key))).unionByName(
        group_by_section(_add_token_offsets_skewed(turns.filter(is_hot_key)))
    )


def _window_spans(budget: int, history: int, section_tokens: int) -> Column:
    """Compute a section's windows as token offsets: ``history`` start, and the new turns' ``start`` and ``end``."""
    system_tokens = coalesce(col("system.tokens"), lit(0))

    def start_window(turn: Column) -> Column:
        capacity = budget - when(turn["start"] > 0, system_tokens).otherwise(0)
        min_offset = greatest(
            turn["start"] - least(lit(history), capacity - turn["tokens"]),
            system_tokens,
        )
        history_start = least(
            turn["start"],
            array_min(F.filter("turns.start", lambda start: start >= min_offset)),
        )
        return array(
            struct(
                history_start,
                turn["start"],
                turn["start"] + turn["tokens"],
                history_start + capacity,
            )
        ).cast(_SPANS_SCHEMA)

    def add_turn(spans: Column, turn: Column) -> Column:
        last_span = try_element_at(spans, lit(-1))
        end = turn["start"] + turn["tokens"]
        should_extend = (end <= last_span["limit"]) | (
            last_span["end"] == system_tokens
        )
        extended = array_append(
            F.slice(spans, 1, size(spans) - 1), last_span.withField("end", end)
        )
        return when(should_extend, extended).otherwise(
            concat(spans, start_window(turn))
        )

    section_turns = F.filter(
        "turns", lambda turn: turn["start"] >= col("section") * section_tokens
    )
    return aggregate(section_turns, array().cast(_SPANS_SCHEMA), add_turn)


def _loss_spans(window_turns: Column, new_turns_start: Column) -> Column:
    """Compute the character spans of new assistant turns' text within the formatted window."""

    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["head"])
        end = start + length(turn["body"])
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(
            turn["is_target"] & (turn["start"] >= new_turns_start), appended
        ).otherwise(acc["spans"])
        return struct((end + len(TURN_END)).alias("length"), spans.alias("spans"))

    initial = struct(
        lit(0).alias("length"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return aggregate(window_turns, initial, add_turn)["spans"]


def format_windows(
    conversations: DataFrame,
    budget: int = 1024,
    history: int = 256,
    count_tokens: Callable[[Column], Column] = estimate_token_count,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as windows of at most ``budget`` tokens.

    Each window has ``conv_id``; ``first_token``, the offset of its first new turn, which orders the windows;
    the formatted ``text``; ``loss_spans``, as zero-based, end-exclusive code point ranges; ``n_tokens``;
    ``repeated_turns``, the number of leading turns repeated from earlier windows; and ``over_budget``.

    Turns are never truncated or dropped: one that doesn't fit alongside the system turn gets a window with
    no history, flagged ``over_budget``. The system turn is the conversation's first turn, if it has that role.
    Null texts and roles are treated as empty, null turn numbers sort last, and null IDs form one conversation.
    Rows with the same turn number are all kept, including duplicates, and are ordered by role, the first
    64 characters of text, then a text hash. Other columns are ignored, and empty input produces no windows.
    """
    if not 0 <= history < budget:
        raise ValueError(
            "The history must be at least 0 tokens and less than the budget"
        )
    turns = conversations.select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_MAX_TURN)).alias("turn"),
        to_valid_text("role").alias("role"),
        to_valid_text().alias("text"),
        (count_tokens(to_valid_text()) + TEMPLATE_TOKENS).cast("long").alias("tokens"),
    )
    section_tokens = _BUDGETS_PER_SECTION * budget
    span, window_turns = col("span"), col("shown")
    system_prefix = array_compact(array(when(span["start"] > 0, col("system"))))
    span_turns = F.filter(
        "turns",
        lambda turn: (turn["start"] >= span["history"]) & (turn["start"] < span["end"]),
    )
    formatted_turns = transform(
        window_turns, lambda turn: concat(turn["head"], turn["body"], lit(TURN_END))
    )
    return (
        _build_sections(turns, section_tokens, history)
        .withColumn("span", explode(_window_spans(budget, history, section_tokens)))
        .withColumn("shown", concat(system_prefix, span_turns))
        .select(
            "conv_id",
            span["start"].alias("first_token"),
            array_join(formatted_turns, "").alias("text"),
            _loss_spans(window_turns, span["start"]).alias("loss_spans"),
            aggregate(
                window_turns["tokens"],
                lit(0).cast("long"),
                lambda total, tokens: total + tokens,
            ).alias("n_tokens"),
            size(
                F.filter(window_turns["start"], lambda start: start < span["start"])
            ).alias("repeated_turns"),
        )
        .withColumn("over_budget", col("n_tokens") > budget)
    )


def new_turns() -> Column:
    """Parse each turn's ``role`` and ``text`` from a window, skipping turns repeated from earlier windows."""

    def parse_turn(formatted_turn: Column) -> Column:
        role_and_text = split(substr(formatted_turn, lit(len(TURN_START) + 1)), "\n", 2)
        return struct(
            url_decode(role_and_text[0]).alias("role"),
            unescape(role_and_text[1]).alias("text"),
        )

    parts = split("text", rf"\Q{TURN_END}\E")
    return transform(
        F.filter(parts, lambda part, i: (i >= col("repeated_turns")) & (part != "")),
        parse_turn,
    )


def loss_text() -> Column:
    """Concatenate the unescaped text of a window's loss spans."""

    def extract_span(span: Column) -> Column:
        return unescape(substr("text", span["start"] + 1, span["end"] - span["start"]))

    return array_join(transform("loss_spans", extract_span), "")
