"""Build training examples from dialogues with any number of speakers.

Each dialogue is rendered once per participant. That participant takes the assistant role, and only
their turns contribute to the loss. Everyone else appears as a named user::

    <|im_start|>user name=ada
    Which beam?<|im_end|>
    <|im_start|>assistant
    The long one.<|im_end|>
"""

from pyspark.sql import DataFrame

from boxmine.functions.sql import exprs, let
from boxmine.operators.joins import lookup_join
from boxmine.operators.ranking import add_range_partitioned_prefix_sum

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"


def render_participant_views(
    turns: DataFrame, speaker_col: str = "role", turns_per_part: int | None = None
) -> DataFrame:
    """Render ``conv_id, turn, <speaker_col>, text`` rows from each participant's point of view.

    Returns ``conv_id, participant, part, n_turns, text, loss_spans``. The spans are end-exclusive
    code point ranges to train on, covering the participant's text and end-of-turn tokens. By
    default, each participant gets one row with the whole dialogue as part 0, regardless of length.

    For very long dialogues, ``turns_per_part`` splits them into parts rendered by separate tasks.
    Each part starts with all preceding system turns and has one row per participant in that part.

    ``system`` turns keep their role, and turns with a null speaker are attributed to the user
    ``unknown``. Neither is a participant, so a dialogue with no other speakers produces no rows.
    Turns are ordered by number, nulls last, and then by speaker and text. Rows are deduplicated,
    null text is treated as empty, and rows with a null ``conv_id`` form one dialogue. To prevent
    turn injection, special tokens in text and names are escaped by inserting a space, and line
    breaks in names are replaced with spaces.
    """
    df = turns.selectExpr(
        "struct(conv_id) AS dialogue",
        f"""struct(turn IS NULL AS unnumbered, turn, string(`{speaker_col}`) AS speaker,
                   coalesce(text, '') AS text) AS said""",
    )
    if turns_per_part is None:
        return _render_dialogues(df.selectExpr("*", "0L AS part"))
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    return _render_dialogues(_split_into_parts(df, turns_per_part))


def _split_into_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a ``part`` column, replicating each system turn into all later parts."""
    numbered = add_range_partitioned_prefix_sum(
        df.distinct(), ["dialogue"], ["said"], "1L", "position"
    )
    chunked = numbered.selectExpr(
        "dialogue", "said", f"position div {turns_per_part} AS own"
    )
    last_parts = chunked.groupBy("dialogue").agg(*exprs("max(own) AS last"))
    parts = f"sequence(own, if(said.speaker = '{SYSTEM}', last, own))"
    return lookup_join(chunked, last_parts, ["dialogue"]).selectExpr(
        *df.columns, f"explode({parts}) AS part"
    )


def _render_dialogues(df: DataFrame) -> DataFrame:
    participants = f"filter(array_distinct(turns.speaker), name -> name != '{SYSTEM}')"
    views = (
        df.groupBy("dialogue", "part")
        .agg(*exprs("sort_array(collect_set(said)) AS turns"))
        .selectExpr("*", f"explode({participants}) AS participant")
    )
    speaker_name = rf"regexp_replace({_escape_special_tokens(f"coalesce(t.speaker, '{UNKNOWN_SPEAKER}')")}, r'\R', ' ')"
    role = f"""CASE t.speaker WHEN participant THEN 'assistant' WHEN '{SYSTEM}' THEN '{SYSTEM}'
               ELSE 'user name=' || {speaker_name} END"""
    messages = rf"""transform(turns, t -> struct(
        '{TURN_START}' || {role} || '\n' AS header,
        {_escape_special_tokens("t.text")} || '{TURN_END}' AS body,
        t.speaker <=> participant AS trained)) AS messages"""
    end_offsets = _prefix_sums(
        "transform(messages, m -> length(m.header) + length(m.body) + 1)"
    )
    span = "struct(ends[i] - 1 - length(m.body) AS start, ends[i] - 1 AS end)"
    spans = f"array_compact(transform(messages, (m, i) -> if(m.trained, {span}, NULL)))"
    return views.selectExpr(
        "dialogue.conv_id", "participant", "part", messages
    ).selectExpr(
        "conv_id",
        "participant",
        "part",
        "size(messages) AS n_turns",
        r"array_join(transform(messages, m -> m.header || m.body || '\n'), '') AS text",
        f"{let('ends', end_offsets, spans)} AS loss_spans",
    )


def _prefix_sums(numbers: str) -> str:
    """Compute prefix sums with a Hillis-Steele scan; appending one at a time is quadratic."""
    rounds = "sequence(0, int(log2(size(numbers))))"
    scan_step = "transform(sums, (own, at) -> own + coalesce(get(sums, at - shiftleft(1, k)), 0))"
    return let(
        "numbers", numbers, f"aggregate({rounds}, numbers, (sums, k) -> {scan_step})"
    )


def _escape_special_tokens(text: str) -> str:
    for token in (TURN_START, TURN_END):
        text = f"replace({text}, '{token}', '{token[0]} {token[1:]}')"
    return text
