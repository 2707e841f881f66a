"""Turning messages that quote each other, as in a mailing list or forum, into chats. Built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from reelmill.functions.text import strip
from reelmill.operators.running import with_preceding_max
from reelmill.operators.skew import lookup_join
from reelmill.sources.folders import Scratch, materialize

TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

# The time that all messages span is cut into about 2 ** 10 periods, which split the work on a common passage.
_PERIOD_BITS = 10


def thread_messages(messages: DataFrame) -> DataFrame:
    """Link each message to the one it quotes, and order the replies into conversations.

    A message has a `message_id`, a `venue` such as its list or topic, when it was `sent` (a time or a whole number),
    a `role` and a `text`. Returns per message: `message_id`, `parent_id`, `conversation_id` (the id of its first
    message), `turn` (from 0), `role`, and the `text` without quotes and the lines that introduce them.

    Each quoted sentence points to the latest earlier message of the venue that said it outside a quote, whatever
    its case, punctuation and line breaks. The parent is the one with the most letters at the shallowest level of
    quoting that points anywhere, so a reply to a lost message joins its nearest known ancestor. Ties go to the later
    message. A message's first reply continues its conversation, and every later reply begins a new one.

    A message whose text or time is null, or that quotes nothing known, has no parent; a null text becomes empty, and
    null venues are one venue. A repeated row counts once, of several rows under one id the earliest stands for it,
    and rows without an id are skipped. Other columns are ignored, and an empty table gives no rows.
    """
    with Scratch(messages.sparkSession) as scratch:
        parsed = scratch.store(_parse_messages(messages))
        replies = scratch.store(
            _find_parents(parsed.filter(F.col("sent").isNotNull()), scratch)
        )
        turns = _number_turns(parsed.select("message_id"), replies, scratch)
        linked = parsed.join(turns, "message_id").join(
            replies.drop("sent"), "message_id", "left"
        )
        return materialize(
            linked.select(
                "message_id", "parent_id", "conversation_id", "turn", "role", "text"
            )
        )


def format_chats(
    threaded: DataFrame, template: str = TURN_TEMPLATE, max_turns: int = 64
) -> DataFrame:
    """Write threaded messages as chats, each turn by a template that takes its role and its text.

    A conversation of any length is cut into parts of `max_turns`. Returns per part: `conversation_id`, `part`
    (from 0), `replies_to` (the parent of its first message), `n_turns` and `text`. A null role is written `unknown`.
    """
    written = F.format_string(
        template, F.coalesce("role", F.lit("unknown")), "text"
    ).alias("written")
    turns = F.sort_array(F.collect_list(F.struct("turn", written)))
    return threaded.groupBy(
        "conversation_id", F.floor(F.col("turn") / max_turns).alias("part")
    ).agg(
        F.min_by("parent_id", "turn").alias("replies_to"),
        F.count("*").alias("n_turns"),
        F.array_join(turns["written"], "").alias("text"),
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """One row per message: its own `text`, and all its `passages`, quoted or not."""
    is_number = isinstance(messages.select("sent").schema[0].dataType, NumericType)
    sent = (
        F.col("sent").cast("long")
        if is_number
        else F.unix_micros(F.col("sent").cast("timestamp"))
    )
    content = F.struct(
        sent.alias("sent"), "venue", "role", F.coalesce("text", F.lit("")).alias("text")
    )
    single = (
        messages.filter(F.col("message_id").isNotNull())
        .groupBy("message_id")
        .agg(F.min(content).alias("content"))
    )
    marked = single.select("message_id", "content.*").withColumn(
        "text", _normalize_quote_markers(F.col("text"))
    )
    own_text = strip(F.regexp_replace("text", r"(?md)^>.*+\n*+", ""))
    passages = F.flatten(
        F.transform(
            _split_quote_blocks(F.col("text")),
            lambda block: _split_passages(block, F.col("venue")),
        )
    )
    return marked.select(
        "message_id", "sent", "role", own_text.alias("text"), passages.alias("passages")
    )


def _normalize_quote_markers(text: Column) -> Column:
    """Text whose lines end in LF and begin with one `>` per level of quoting. Lines like `Ann wrote:` are gone."""
    marked = F.regexp_replace(
        F.regexp_replace(text, r"\r\n?", "\n"), r"(?md)(?:^|\G)[ \t]*+>", ">"
    )
    return F.regexp_replace(
        marked, r"(?md)^(>*+).*\b(?:wrote|writes):[ \t]*+\n(?=(?:\1[ \t]*+\n)*+\1>)", ""
    )


def _split_quote_blocks(marked: Column) -> Column:
    """The runs of lines that are at one level of quoting."""
    return F.regexp_extract_all(marked, F.lit(r"(?md)^(>*+).*+(?:\n\1(?!>).*+)*+"), 0)


def _split_passages(block: Column, venue: Column) -> Column:
    """A block's sentences: the `depth` of quoting, a `key` of the venue and the letters and digits, and its `size`."""
    sentences = F.regexp_replace(
        F.lower(block), r"[.!?](?=\s)|[。！？]|\n>*+[ \t]*+(?=\n)", "\r"
    )
    normalized = F.array_remove(
        F.split(F.regexp_replace(sentences, r"[^\p{L}\p{N}\r]++", ""), "\r"), ""
    )
    depths = F.array_repeat(
        F.length(F.regexp_extract(block, r"\A>*+", 0)), F.size(normalized)
    )

    def passage(sentence: Column, depth: Column) -> Column:
        key = F.xxhash64(venue, sentence)
        size = F.length(sentence)
        return F.struct(depth.alias("depth"), key.alias("key"), size.alias("size"))

    return F.zip_with(normalized, depths, passage)


def _find_parents(parsed: DataFrame, scratch: Scratch) -> DataFrame:
    """The `parent_id` of every message that has one."""
    passages = parsed.select("message_id", "sent", F.inline("passages"))
    said = F.min(F.when(F.col("depth") == 0, F.struct("sent", "message_id")))
    moments = passages.groupBy("key", "sent").agg(
        said.alias("said"), F.max("depth").alias("deepest")
    )
    earliest, latest = parsed.agg(F.min("sent"), F.max("sent")).first()
    block_bits = max(((latest or 0) - (earliest or 0)).bit_length() - _PERIOD_BITS, 0)
    traced = with_preceding_max(
        scratch.store(moments), "key", "sent", "said", "source", block_bits
    )
    sources = traced.filter(
        (F.col("deepest") > 0) & F.col("source").isNotNull()
    ).select("key", "sent", "source")

    pointers = lookup_join(
        passages.filter(F.col("depth") > 0), scratch.store(sources), ["key", "sent"]
    )
    votes = pointers.groupBy("message_id", "sent", "depth", "source").agg(
        F.sum("size").alias("size")
    )
    winner = F.max(F.struct(-F.col("depth"), "size", "source"))["source"]["message_id"]
    return votes.groupBy("message_id", "sent").agg(winner.alias("parent_id"))


def _number_turns(ids: DataFrame, replies: DataFrame, scratch: Scratch) -> DataFrame:
    """Each message's `conversation_id` and `turn`, by pointer doubling along the chains of first replies.

    A chain of n messages takes log n steps. Messages that have not reached their start all point equally far back,
    so no two of them meet on one key, however long a conversation is.
    """
    first_replies = replies.groupBy("parent_id").agg(
        F.min(F.struct("sent", "message_id")).alias("first")
    )
    chained = ids.join(
        first_replies.select("parent_id", "first.message_id"), "message_id", "left"
    )
    starts = F.col("parent_id").isNull()
    pointers = chained.select(
        "message_id",
        F.coalesce("parent_id", "message_id"),
        (~starts).cast("long"),
        starts,
    )
    pointers = scratch.store(
        pointers.toDF("message_id", "conversation_id", "turn", "settled")
    )
    while not (open_ones := pointers.filter(~F.col("settled"))).isEmpty():
        followed = open_ones.join(
            pointers.toDF("conversation_id", "further", "turns", "arrived"),
            "conversation_id",
        )
        doubled = followed.select(
            "message_id", "further", F.col("turn") + F.col("turns"), "arrived"
        )
        previous = pointers
        pointers = scratch.store(pointers.filter("settled").union(doubled))
        scratch.release(previous)
    return pointers.drop("settled")
