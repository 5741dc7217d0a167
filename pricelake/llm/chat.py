"""Format conversations of typed content parts as training text with a loss mask.

A turn is rendered as ``<turn>role<body>content</turn>`` followed by a newline. Text parts have
``&`` and ``<`` escaped to prevent delimiter injection. An image, audio or document part becomes a
numbered placeholder such as ``<image 1>``, and its reference is recorded with the number of tokens
that the placeholder will expand to.

Uses only built-in Spark functions and a single shuffle.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    format_string,
    greatest,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    replace,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

_OPEN = "<turn>"
_BODY = "<body>"
_CLOSE = "</turn>\n"
_TURN_PATTERN = rf"{_OPEN}([^<]*+){_BODY}((?:[^<]++|<(?!/))*+){_CLOSE}"
_TEXT_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|\S"
_LAST_BLOCK = 2**63 - 1


def build_content_part(part_type: str, **fields: Column) -> Column:
    """Build a ``part_type`` content part from a subset of `PART_FIELDS`; the rest are null."""
    values = {"type": lit(part_type), **fields}
    return struct(
        *(
            lit(values.get(name)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def convert_text_to_parts(conversations_df: DataFrame) -> DataFrame:
    """Convert the ``text`` column of plain-text conversation rows into a ``parts`` array."""
    parts = array(build_content_part("text", text=col("text")))
    return conversations_df.select("conv_id", "turn", "role", parts.alias("parts"))


class PartVisitor(ABC):
    """Builds a column expression for a content part, with one method per part type."""

    def visit(self, part: Column) -> Column:
        """Dispatch on the part type, treating null as text and unknown types as documents."""
        part_type = coalesce(part["type"], lit("text"))
        return (
            when(part_type == "text", self.text(coalesce(part["text"], lit(""))))
            .when(part_type == "image", self.image(part["width"], part["height"]))
            .when(part_type == "audio", self.audio(part["seconds"]))
            .otherwise(self.document(part["pages"]))
        )

    @abstractmethod
    def text(self, text: Column) -> Column:
        """Handle a text part."""

    @abstractmethod
    def image(self, width: Column, height: Column) -> Column:
        """Handle an image part, with dimensions in pixels."""

    @abstractmethod
    def audio(self, seconds: Column) -> Column:
        """Handle an audio part."""

    @abstractmethod
    def document(self, pages: Column) -> Column:
        """Handle a document part."""


@dataclass(frozen=True)
class PartRenderer(PartVisitor):
    """Renders a part as escaped text, or as the placeholder for attachment ``number``."""

    number: Column

    def text(self, text: Column) -> Column:
        return escape(text)

    def image(self, width: Column, height: Column) -> Column:
        return format_string("<image %d>", self.number)

    def audio(self, seconds: Column) -> Column:
        return format_string("<audio %d>", self.number)

    def document(self, pages: Column) -> Column:
        return format_string("<document %d>", self.number)


@dataclass(frozen=True)
class TokenCounter(PartVisitor):
    """Counts the tokens that a part expands to.

    Text has one token per word or other non-whitespace character. Images have one token per square
    patch, and unknown dimensions default to ``default_side`` pixels. A missing or invalid duration
    counts as one token, and a missing or invalid page count as one page. Each turn adds
    ``per_turn`` tokens for its delimiters and role.
    """

    patch_side: int = 28
    default_side: int = 448
    per_audio_second: int = 25
    per_page: int = 256
    per_turn: int = 4

    def text(self, text: Column) -> Column:
        return regexp_count(text, lit(_TEXT_TOKEN_PATTERN)).cast("bigint")

    def image(self, width: Column, height: Column) -> Column:
        patch_cols, patch_rows = (
            ceil(when(side > 0, side).otherwise(self.default_side) / self.patch_side)
            for side in (width, height)
        )
        return patch_cols * patch_rows

    def audio(self, seconds: Column) -> Column:
        is_valid = (seconds > 0) & (seconds < 2**31)
        return when(is_valid, ceil(seconds * self.per_audio_second)).otherwise(1)

    def document(self, pages: Column) -> Column:
        return greatest(pages, lit(1)).cast("bigint") * self.per_page


def format_conversations(
    turns_df: DataFrame,
    token_counter: TokenCounter = TokenCounter(),
    trained_role: str = "assistant",
    segment_turns: int = 256,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts``, ordered by ``turn``.

    Returns one row per conversation segment. Long conversations are split at each ``turn`` that is
    a multiple of ``segment_turns``, and after that many rows, so that no task has to collect a
    whole conversation. Order by ``segment`` to reassemble them. Each row has:

    - ``formatted``, with its ``n_turns`` and ``n_tokens`` (including expanded attachments);
    - ``loss_spans``: the zero-based ``start`` and the ``length``, in code points, of each text part
      from ``trained_role``;
    - ``attachments``: the ``number``, ``type``, ``uri``, ``start`` and ``n_tokens`` of each.

    Null roles, null text and turns without parts are treated as empty. Null turn numbers sort last,
    ties are broken by role and content, and duplicates are kept. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input produces empty output.
    """
    block = coalesce(floor(col("turn") / segment_turns), lit(_LAST_BLOCK))
    block_window = Window.partitionBy("conv_id", "block").orderBy(
        "turn", "role", "parts"
    )
    parts_df = (
        turns_df.select("conv_id", block.alias("block"), "turn", "role", "parts")
        .withColumn("turn_no", row_number().over(block_window) - 1)
        .select(
            "conv_id",
            "block",
            floor(col("turn_no") / segment_turns).alias("run"),
            "turn_no",
            "role",
            array_size("parts").alias("n_parts"),
            posexplode_outer("parts").alias("part_no", "part"),
        )
    )
    rendered_df = _render_parts(parts_df, token_counter, trained_role)
    sorted_parts = sort_array(collect_list(struct("turn_no", "part_no", "piece")))
    segments_df = rendered_df.groupBy("conv_id", "block", "run").agg(
        array_join(sorted_parts["piece"], "").alias("formatted"),
        count_if("opens").alias("n_turns"),
        F.sum("n_tokens").alias("n_tokens"),
        sort_array(collect_list("loss_span")).alias("loss_spans"),
        sort_array(collect_list("attachment")).alias("attachments"),
    )
    segment = struct("block", "run").alias("segment")
    return segments_df.select("conv_id", segment, *segments_df.columns[3:])


def _render_parts(
    parts_df: DataFrame, token_counter: TokenCounter, trained_role: str
) -> DataFrame:
    """Render each part as text, adding delimiters before a turn's first part and after its last."""
    part = col("part")
    part_no = zeroifnull("part_no")
    running_window = Window.partitionBy("conv_id", "block", "run").orderBy(
        "turn_no", "part_no"
    )
    is_text = coalesce(part["type"] == "text", lit(True))
    role = coalesce("role", lit(""))
    prefix = when(part_no == 0, concat(lit(_OPEN), escape(role), lit(_BODY))).otherwise(
        ""
    )
    suffix = when(part_no + 1 >= zeroifnull("n_parts"), _CLOSE).otherwise("")

    length = F.length("content").cast("bigint")
    start = F.sum(F.length("piece")).over(running_window) - F.length(suffix) - length
    attachment = struct("number", "part.type", "part.uri", "start", "n_tokens")
    span = struct("start", length.alias("length"))
    return (
        parts_df.withColumn("number", count_if(~is_text).over(running_window))
        .withColumn("content", PartRenderer(col("number")).visit(part))
        .withColumn("piece", concat(prefix, "content", suffix))
        .withColumns(
            {
                "start": start,
                "opens": part_no == 0,
                "n_tokens": token_counter.visit(part),
            }
        )
        .withColumn("attachment", when(~is_text, attachment))
        .withColumn("loss_span", when(is_text & (role == trained_role), span))
        .withColumn(
            "n_tokens",
            col("n_tokens") + col("opens").cast("int") * token_counter.per_turn,
        )
    )


def escape(text: Column) -> Column:
    """Escape ``&`` and ``<`` so that the result contains no literal ``<``."""
    return replace(replace(text, lit("&"), lit("&amp;")), lit("<"), lit("&lt;"))


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return replace(replace(text, lit("&lt;"), lit("<")), lit("&amp;"), lit("&"))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into turns with a ``role`` and ``text``, keeping placeholders."""
    roles, texts = (
        regexp_extract_all(formatted, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda r, t: struct(unescape(r).alias("role"), unescape(t).alias("text")),
    )


def extract_masked_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by ``loss_spans``, unescaped and concatenated with no separator."""

    def extract_span(span: Column) -> Column:
        return substring(
            formatted, (span["start"] + 1).cast("int"), span["length"].cast("int")
        )

    return unescape(array_join(transform(loss_spans, extract_span), ""))


def conversation_digests(segments_df: DataFrame) -> DataFrame:
    """Parse the output of `format_conversations` and hash each conversation to audit an export.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    covers the text in the loss spans. SHA-256 cannot be combined from partial hashes, so unlike
    formatting, this requires each conversation to fit in a single value.
    """
    turns = col("turns")
    formatted = col("formatted")
    lines = transform(
        turns, lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    parsed_segment = struct(
        "segment",
        array_join(lines, "").alias("turns"),
        extract_masked_text(formatted, col("loss_spans")).alias("loss"),
    )
    conversations_df = (
        segments_df.withColumn("turns", parse_turns(formatted))
        .groupBy("conv_id")
        .agg(
            F.sum(size(turns)).alias("n_turns"),
            sort_array(collect_list(parsed_segment)).alias("read"),
            F.sum(F.length(formatted)).alias("formatted_chars"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(size("attachments")).alias("n_attachments"),
        )
    )
    loss_text = array_join("read.loss", "")
    return conversations_df.select(
        "conv_id",
        "n_turns",
        sha2(array_join("read.turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_tokens",
        "n_attachments",
    )
