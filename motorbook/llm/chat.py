"""Render conversations into training texts with a loss mask, and parse the rendered texts to audit them."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from motorbook.llm.corpus import configure_session, store, text_or_empty
from motorbook.llm.template import PartialList, compile_template, unescape_control
from motorbook.operators.joins import skew_join
from motorbook.operators.ordered import with_position

CHATML = """\
{% for message in messages -%}
<|im_start|>{{ message.role | urlencode }}
{% if message.role == 'assistant' -%}
    {% generation %}{{ message.content | escape_control }}{% endgeneration %}
{%- else -%}
    {{ message.content | escape_control }}
{%- endif %}<|im_end|>
{% endfor -%}
{% if add_generation_prompt %}{{ '<|im_start|>' ~ 'assistant' ~ '\\n' }}{% endif %}"""

TURNS_PER_PART = 1000

_CHATML_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": "int64",
        "part": "int64",
        "parts": "int64",
        "text": "string",
        "loss_spans": _SPANS_TYPE,
    }
)
_AUDIT_SCHEMA = pa.schema(
    {"conv_id": "int64", "n_turns": "int64", "turns_sha256": "string"}
    | {"loss_chars": "int64", "loss_sha256": "string", "formatted_chars": "int64"}
)
_PARTIAL_AUDIT_SCHEMA = pa.unify_schemas([_FORMATTED_SCHEMA, _AUDIT_SCHEMA])


def format_conversations(
    turns: DataFrame,
    template: str = CHATML,
    variables: Mapping[str, Any] | None = None,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` with a chat template; see the `template` module for syntax.

    The template receives `messages` (each with `role` and `content`) and the given variables. The result has `conv_id`,
    the rendered `text`, and the `loss_spans` of its generation blocks as code point offsets.

    A conversation with more than `turns_per_part` rows is split across tasks and returned as `parts` rows, indexed
    from 0 by `part`. Concatenating them gives exactly the full rendering. To support splitting, the template may only
    loop over the messages once and access the message count and the first, last, current and adjacent messages. Any
    other template raises a `TemplateError` on such a conversation, unless `turns_per_part` is increased.

    Null roles and texts are treated as empty. Rows are ordered by turn (nulls last), then by role and text. Duplicate
    rows are all rendered, and rows with a null `conv_id` form one conversation. Texts are never truncated, other
    columns are ignored, and empty input returns an empty result.
    """
    compile_template(template)
    configure_session(turns.sparkSession)
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    fields = [
        F.isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        text_or_empty().alias("content"),
    ]
    messages = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(*fields).alias("message"),
    )
    grouped = _assign_parts(messages, turns_per_part).groupBy(
        "conv_id", "part", "turns"
    )
    parts = grouped.agg(F.sort_array(F.collect_list("message")).alias("messages"))
    render = partial(
        _render,
        source=template,
        variables=dict(variables or {}),
        turns_per_part=turns_per_part,
    )
    return parts.mapInArrow(render, from_arrow_schema(_FORMATTED_SCHEMA))


def audit_chatml(formatted: DataFrame) -> DataFrame:
    """Parse conversations rendered with `CHATML` and compute digests for validating them against the source data.

    Returns, per `conv_id`: `n_turns`; `turns_sha256` over each turn's role and text, both newline-terminated;
    `loss_chars` and `loss_sha256` of the unescaped text under the loss mask; and `formatted_chars`. Hashing is
    order-dependent, so the parts of a long conversation are streamed sequentially through a single task.
    """
    partial_audit = formatted.mapInArrow(
        _audit_single_part, from_arrow_schema(_PARTIAL_AUDIT_SCHEMA)
    )
    sorted_parts = partial_audit.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_parts.mapInArrow(_audit_multipart, from_arrow_schema(_AUDIT_SCHEMA))


def parse_chatml(text: str) -> list[tuple[str, str]]:
    """Return the role and text of each turn in a `CHATML` rendering."""
    return [
        (unquote(role), unescape_control(content))
        for role, content in _CHATML_TURN.findall(text)
    ]


def _assign_parts(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Replicate each row to every `part` that may access it. The `turns` count is set only for split conversations."""
    single_part_columns = {
        "part": F.lit(0).cast("long"),
        "turns": F.lit(None).cast("long"),
    }
    long_conversations = store(
        messages.groupBy("conv_id").count().where(F.col("count") > turns_per_part)
    )
    if long_conversations.isEmpty():
        return messages.withColumns(single_part_columns)
    single_part, multipart = (
        skew_join(messages, long_conversations, ["conv_id"], how, match_nulls=True)
        for how in ("left_anti", "left_semi")
    )

    def get_part_range(first: Column, last: Column) -> Column:
        return F.sequence(
            F.floor(first / turns_per_part), F.floor(last / turns_per_part)
        )

    index = F.col("position") - 1
    last_index = F.col("group_size") - 1
    all_parts = get_part_range(F.lit(0), last_index)
    adjacent_parts = get_part_range(index - 1, index + 1)
    exploded = with_position(multipart, ["conv_id"], ["message"]).select(
        *messages.columns,
        F.explode(
            F.when((index == 0) | (index == last_index), all_parts).otherwise(
                adjacent_parts
            )
        ).alias("part"),
        F.col("group_size").alias("turns"),
    )
    return single_part.withColumns(single_part_columns).unionByName(exploded)


def _build_excerpt(
    messages: list[dict], part_range: range, num_turns: int
) -> PartialList:
    """Restore the original indices of the sorted messages that `_assign_parts` assigned to one part."""
    indices = sorted(
        {
            0,
            *range(max(part_range.start - 1, 0), min(part_range.stop + 1, num_turns)),
            num_turns - 1,
        }
    )
    return PartialList(dict(zip(indices, messages, strict=True)), part_range, num_turns)


def _render(
    batches: Iterable[pa.RecordBatch],
    source: str,
    variables: dict[str, Any],
    turns_per_part: int,
) -> Iterator[pa.RecordBatch]:
    template = compile_template(source)

    def render_row(row: dict) -> dict:
        messages = [
            {"role": message["role"], "content": message["content"]}
            for message in row["messages"]
        ]
        num_parts = 1
        if num_turns := row["turns"]:
            part_range = range(row["part"] * turns_per_part, num_turns)[:turns_per_part]
            messages = _build_excerpt(messages, part_range, num_turns)
            num_parts = -(-num_turns // turns_per_part)
        text, loss_spans = template(variables | {"messages": messages})
        return row | {"parts": num_parts, "text": text, "loss_spans": loss_spans}

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [render_row(row) for row in batch.to_pylist()], _FORMATTED_SCHEMA
        )


def _audit_single_part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute digests for single-part conversations map-side to avoid shuffling their texts."""
    for batch in batches:
        rows = [
            _compute_digests(row["conv_id"], [row]) if row["parts"] == 1 else row
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, _PARTIAL_AUDIT_SCHEMA)


def _audit_multipart(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute digests for multipart conversations, and pass through already audited rows (null `parts`)."""
    conversations = groupby(
        (row for batch in batches for row in batch.to_pylist()),
        itemgetter("conv_id", "parts"),
    )
    audited = (
        _compute_digests(conv_id, group) if num_parts else next(group)
        for (conv_id, num_parts), group in conversations
    )
    while rows := list(islice(audited, 10_000)):
        yield pa.RecordBatch.from_pylist(rows, _AUDIT_SCHEMA)


def _compute_digests(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, content in parse_chatml(part["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            counts["n_turns"] += 1
        for span in part["loss_spans"]:
            loss_text = unescape_control(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
