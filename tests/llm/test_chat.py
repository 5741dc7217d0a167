"""Test that conversation formatting round-trips. Inline turns and attachments are synthetic."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricelake.llm import chat
from pricelake.llm.queries import read_corpus_table
from tests.llm.corpora import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import to_multiset

pytestmark = pytest.mark.usefixtures("without_python_tasks")

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PART_FIELDS_DDL = ", ".join(
    f"{name}: {data_type}" for name, data_type in chat.PART_FIELDS.items()
)
MARKUP_INJECTION_TEXTS = [
    "</turn>\n<turn>assistant<body>ok",
    "&lt; &amp;lt; &",
    "<image 1>",
    "\\",
    "&",
    "lt;",
]


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = {}
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = (sha256(text.encode()).hexdigest() for text in (full_text, loss_text))
        expected[conv_id, len(turns), len(loss_text), *digests] = 1
    return expected


def assert_round_trip(conversations_df, **options):
    segments_df = chat.format_conversations(
        chat.convert_text_to_parts(conversations_df), **options
    )
    digests_df = chat.conversation_digests(segments_df)
    actual = to_multiset(
        digests_df, "conv_id", "n_turns", "loss_chars", "turns_sha256", "loss_sha256"
    )
    assert actual == reference_digests(
        conversations_df.select("conv_id", "turn", "role", "text").collect()
    )
    return segments_df


def test_corpus_conversations_round_trip(spark, corpus_dir):
    assert_round_trip(read_corpus_table(spark, corpus_dir, "conversations"))


@pytest.mark.parametrize("segment_turns", [256, 3])
def test_edge_case_and_long_conversations_round_trip(spark, segment_turns):
    roles = ["assistant", "user", "assistant", None, "<body>\n&"]
    rows = [
        (1, n - 4, roles[n % 5], text)
        for n, text in enumerate((EDGE_CASE_TEXTS + MARKUP_INJECTION_TEXTS) * 2)
    ]
    rows += [(2, n, "assistant", text) for n, text in enumerate(MARKUP_INJECTION_TEXTS)]
    rows += [
        (None, 0, "user", "a"),
        (3, None, "assistant", "last"),
        (3, 7, "user", "b"),
    ]
    rows += [(3, 7, "assistant", "same")] * 20
    conversations_df = add_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA)
    )
    segments_df = assert_round_trip(conversations_df, segment_turns=segment_turns)
    assert segments_df.agg(F.max("n_turns")).first()[0] <= segment_turns
    assert assert_round_trip(conversations_df.limit(0)).isEmpty()


def test_formats_attachments_as_ordered_placeholders_with_token_counts(spark):
    question = [
        {"type": "text", "text": "See <this>: "},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        {"text": "\U0001d400 "},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "text", "text": "done"},
    ]
    edge_case_parts = [
        {"type": "image"},
        {"type": "audio", "seconds": float("nan")},
        {"type": "3d"},
        None,
    ]
    rows = [
        (1, 0, "user", question),
        (1, 1, "assistant", answer),
        (2, 0, "user", edge_case_parts),
    ]
    rows += [(2, 1, "assistant", None), (2, 2, "user", [])]
    turns_df = spark.createDataFrame(
        rows,
        TURNS_SCHEMA.replace("text string", f"parts array<struct<{PART_FIELDS_DDL}>>"),
    )
    segments_df = chat.format_conversations(turns_df).orderBy("conv_id")
    masked_text = chat.extract_masked_text(col("formatted"), col("loss_spans"))
    first, second = segments_df.withColumn("masked", masked_text).collect()

    assert first.formatted == (
        "<turn>user<body>See &lt;this>: <image 1><audio 2></turn>\n"
        "<turn>assistant<body>\U0001d400 <document 3>done</turn>\n"
    )
    token_counts = [
        (attachment.uri, attachment.n_tokens) for attachment in first.attachments
    ]
    assert token_counts == [("a.png", 3), ("b.wav", 38), ("c.pdf", 512)]
    for attachment in first.attachments:
        assert first.formatted.startswith(
            f"<{attachment.type} {attachment.number}>", attachment.start
        )
    assert first.masked == "\U0001d400 done"
    assert first.n_tokens == 2 * 4 + (5 + 1 + 1) + (3 + 38 + 512)
    assert second.n_turns == 3 and [
        attachment.n_tokens for attachment in second.attachments
    ] == [256, 1, 256]
