"""Tests for the template compiler and for rendering and parsing conversations. All chat turns are synthetic."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from motorbook.llm.chat import CHATML, audit_chatml, format_conversations, parse_chatml
from motorbook.llm.template import (
    PartialList,
    Node,
    TemplateError,
    compile_template,
    fold,
    parse,
    unescape_control,
)
from tests.support import assert_same_rows

VARIABLES = {
    "turns": [{"role": "system", "text": " be kind "}, {"role": "user", "text": "hi"}],
    "n": 7,
}
ADVERSARIAL_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<",
    "|",
    "\\",
    "\n",
    "%0A",
    "{{ n }}",
    "😀",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS)).map("".join)


def make_turns_df(spark, rows):
    schema = pa.schema(
        {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
    )
    schema = pa.schema(
        [
            *schema,
            *[(name, "string") for name in ("message", "part", "count", "position")],
        ]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "{{ 1 + 2 * n - -3 }} {{ (1 + n) // 3 % 2 }} {{ 'n=' ~ n ~ none }}",
            "18 0 n=7",
        ),
        (
            "{{ '[' + turns[0].text | trim | upper + ']' }}{{ turns[-1]['role'][:2] }}",
            "[BE KIND]us",
        ),
        (
            "{% for t in turns %}{{ loop.index }}{{ t.role }}{{ ',' if not loop.last }}{% endfor %}",
            "1system,2user",
        ),
        (
            "{% if n < 5 %}a{% elif n in [6, 7] and 'x' not in 'abc' %}b{% else %}c{% endif %}",
            "b",
        ),
        (
            "{% set rest = turns[1:] %}{% for t in rest %}{% set n = 0 %}{% endfor %}{{ rest | length }}{{ n }}",
            "17",
        ),
        (
            "{{ missing.field }}{{ missing | default('-') }}{{ missing or 'x' }}{{ n or 'never' | fail }}",
            "-x7",
        ),
        ("a \n{#- note -#}\n b {{- '}}\\n\\'' -}} c {d}", "ab}}\n'c {d}"),
        ("{{ turns.append }}{{ turns['__class__'] }}{{ ''.join }}{{ n.real }}", ""),
        (
            "{{ 'a' if not tools is defined }}{{ 'b' if n is not none and turns[0] is mapping }}",
            "ab",
        ),
        (
            "{{ turns[1] | tojson if turns[1].text is string }}",
            '{"role": "user", "text": "hi"}',
        ),
    ],
)
def test_renders_supported_syntax(source, text):
    assert compile_template(source)(VARIABLES).text == text


@pytest.mark.parametrize(
    "source",
    [
        "{{ turns.__class__ }}",
        "{{ open('file') }}",
        "{{ n | eval }}",
        "{{ n is callable }}",
        "{{ n is not }}",
        "{% import 'os' %}",
        "{{ 'x' * 1000000000000 }}",
        "{{ '%9999999999d' % n }}",
        "{{ 1 // 0 }}",
        "{{ 'roles must alternate' | fail }}",
        "{% for x in n %}{% endfor %}",
        "{% if n %}open",
        "{% endfor %}",
        "{{ n %}",
        "{{ n",
        "{# open",
        "{{ " + "(" * 2000 + " }}",
    ],
)
def test_rejects_sandbox_escapes_and_invalid_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source)(VARIABLES)


@given(
    st.lists(
        st.sampled_from(
            "{{ }} {% %} if else endif for in endfor set = n . [ ] ( ) | - : 1 'a'".split()
        )
    )
)
@settings(deadline=None, database=None, max_examples=500)
def test_any_template_renders_or_raises_template_error(tokens):
    try:
        assert isinstance(compile_template(" ".join(tokens))(VARIABLES).text, str)
    except TemplateError as error:
        assert str(error)


def test_folds_constants_and_static_branches_into_text():
    source = "a{{ ('b' ~ 2 * 3) | upper }}{% if 1 > 2 and n %}{{ 1 // 0 }}{% else %}c{% endif %}{{ false or n }}"
    assert fold(parse(source)).children == (
        Node("text", "aB6c"),
        Node("print", None, (Node("variable", "n"),)),
    )


def test_generation_spans_use_code_point_offsets():
    source = (
        "😀{% generation %}a{% generation %}b{% endgeneration %}{% endgeneration %}"
    )
    source += "-{% generation %}{% endgeneration %}"
    assert compile_template(source)({}) == ("😀ab-", [(1, 3), (4, 4)])


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        ),
        max_size=4,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_content_and_role_cannot_inject_turns(turns):
    text, spans = compile_template(CHATML)(
        {"messages": [{"role": role, "content": content} for role, content in turns]}
    )
    assert parse_chatml(text) == turns and text.count("<|") == 2 * len(turns)
    loss_texts = [unescape_control(text[start:end]) for start, end in spans]
    assert loss_texts == [content for role, content in turns if role == "assistant"]


@pytest.mark.parametrize("turns_per_part", [1000, 4])
def test_round_trip_preserves_all_turns_in_order(spark, turns_per_part):
    conversations = {
        1: [
            (-1, "system", "é"),
            (0, None, "b"),
            (0, "user", None),
            (0, "user", "a"),
            (None, "assistant", "<|x|>"),
        ],
        2: [(0, "assistant", "same")] * 9,
        3: [
            (10 * turn, ["user", "assistant"][turn % 2], f"say {turn}")
            for turn in range(101)
        ],
        None: [(0, "assistant", "long " * 200_000)],
    }
    turns_df = make_turns_df(
        spark,
        [
            (conv_id, *turn)
            for conv_id, turns in conversations.items()
            for turn in turns
        ],
    )
    formatted_df = format_conversations(turns_df, turns_per_part=turns_per_part)
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        rendered_length = (
            len(transcript)
            + len(turns) * len("<|im_start|><|im_end|>")
            + transcript.count("<|")
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append(
            (
                conv_id,
                len(turns),
                digests[0],
                len(loss_text),
                digests[1],
                rendered_length,
            )
        )
    assert_same_rows(audit_chatml(formatted_df), expected)
    assert max(len(parse_chatml(row["text"])) for row in formatted_df.collect()) == min(
        turns_per_part, 101
    )


def test_prefix_and_suffix_render_in_first_and_last_parts(spark):
    source = "{{ bos }}{% for m in messages %}{{ loop.index }}{% endfor %}."
    turns_df = make_turns_df(spark, [(1, turn, "user", "hi") for turn in range(5)])
    formatted_df = format_conversations(
        turns_df, source, {"bos": "^"}, turns_per_part=2
    )
    assert_same_rows(
        formatted_df.select("part", "parts", "text"),
        [(0, 3, "^12"), (1, 3, "34"), (2, 3, "5.")],
    )
    assert audit_chatml(format_conversations(make_turns_df(spark, []))).isEmpty()


@pytest.mark.parametrize("turns_per_part", [1, 3])
def test_concatenated_parts_match_full_rendering(spark, turns_per_part):
    source = """{% generation %}{{ messages | length }}{% endgeneration %}
        {%- if messages[0].role == 'system' %}{% set system = messages[0].content %}{% set messages = messages[1:] %}
        {%- endif %}
        {%- for m in messages %}{{ system if loop.first }}
            {{- '<' if loop.first or messages[loop.index0 - 1].role != m.role }}
            {%- generation %}{{ m.content }}{% endgeneration %}
            {{- '>' if messages[loop.index].role != m.role }}{{ '!' if loop.last }}
        {%- endfor %}{{ messages[-1].role }}{{ messages[20:] == [] }}"""
    roles = [
        "system",
        "user",
        "tool",
        "tool",
        "tool",
        "assistant",
        "user",
        "user",
        "assistant",
        "user",
    ]
    conversations = {1: roles, 2: roles[1:], 3: roles[:4], 4: roles[:2], 5: roles[:1]}
    rows = [
        (key, turn, role, f"say {turn}")
        for key, conv_roles in conversations.items()
        for turn, role in enumerate(conv_roles)
    ]
    parts = sorted(
        format_conversations(
            make_turns_df(spark, rows), source, turns_per_part=turns_per_part
        ).collect()
    )
    for conv_id in conversations:
        text, spans = "", []
        for part in (part for part in parts if part["conv_id"] == conv_id):
            spans += [
                (len(text) + start, len(text) + end)
                for start, end in part["loss_spans"]
            ]
            text += part["text"]
        messages = [
            {"role": role, "content": content}
            for key, _, role, content in rows
            if key == conv_id
        ]
        assert (text, spans) == compile_template(source)({"messages": messages})


@pytest.mark.parametrize(
    "source",
    [
        "{{ items[5] }}",
        "{{ items }}",
        "{{ 'z' in items }}",
        "{% for item in items %}{% endfor %}" * 2,
    ],
)
def test_partial_list_raises_on_unsupported_access(source):
    with pytest.raises(TemplateError, match="in parts"):
        compile_template(source)(
            {"items": PartialList({0: "a", 1: "b", 2: "c", 9: "j"}, range(2), 10)}
        )
