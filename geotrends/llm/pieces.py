"""SentencePiece ids of whole texts, with giant documents split over many tasks."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.llm.batches import bound_batches, keep_in_worker
from geotrends.sources import work_root

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Longer texts are cut into chunks of this many characters.
CHUNK_CHARS = 1 << 15
CACHED_WORDS, CACHED_PAIRS = 500_000, 500_000

State = tuple[int, str]


class PieceModel:
    """The merges of a byte-pair SentencePiece model, as paths through a lattice of pieces.

    A text's encoding is the one path on which every piece and its successor
    stay apart when the two are encoded by themselves.  So an edge between two
    pieces weighs zero if they do and minus infinity if they don't, and the
    encoding is the path of greatest weight.  Which piece ends the encoding of a
    prefix then follows from the prefixes before it, and any stretch of text can
    be solved for every way in which the text before it might end.
    """

    def __init__(self, model: bytes):
        self.source = source = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(source.get_piece_size())
        self.bytes = {int(source.id_to_piece(i)[1:-1], 16): i for i in every if source.is_byte(i)}
        plain = [i for i in every if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))]
        self.ids = {source.id_to_piece(i): i for i in plain}
        self.names = {i: p.replace(SPACE, " ").encode() for p, i in self.ids.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.longest = max(map(len, self.ids))
        automaton = ahocorasick.Automaton()
        # Beside each piece, the pieces met in front of it, and whether the two stay apart.
        self.after: dict[str, dict[str, bool]] = {piece: {} for piece in self.ids}
        self.pairs = 0
        for piece, before in self.after.items():
            automaton.add_word(piece, (piece, len(piece), before.get))
        automaton.make_automaton()
        self.found_in = automaton.iter
        # No piece reaches over the start of a word or a line end, unless the model says otherwise.
        joined = any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", p, re.S) for p in self.ids)
        self.words = re.compile("(?s).+" if joined else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.known: dict[str, bytes] = {}
        self.known_before: dict[str, bytes] = {}

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether two pieces in a row are their own encoding; an empty ``left`` asks it of ``right`` alone."""
        known = self.after.get(right, {})
        if left not in known:
            self.pairs += 1
            if self.pairs > CACHED_PAIRS:
                self.pairs = 1
                for before in self.after.values():
                    before.clear()
            # No merge reaches over the line end in front, so the pieces are encoded as in the middle of a text.
            known[left] = self.source.encode("\n" + left + right)[2:] == self.ids_of([x for x in (left, right) if x])
        return known[left]

    def ids_of(self, pieces: list[str]) -> list[int]:
        """Ids of pieces; a character that is no piece gives the ids of its bytes."""
        try:
            return [self.ids[p] for p in pieces]
        except KeyError:
            return list(chain.from_iterable([self.ids[p]] if p in self.ids else [self.bytes[b] for b in p.encode()] for p in pieces))

    def endings(self, text: str, before: str = "") -> list[str | None]:
        """For each prefix, the last piece of its encoding after the piece ``before``; None where there is none."""
        last: list[str | None] = [before, *[None] * len(text)]
        for end, (piece, size, apart) in self.found_in(text):
            end += 1
            if last[end] is None:
                previous = last[end - size]
                if previous is not None:
                    fits = apart(previous)
                    if self.stay_apart(previous, piece) if fits is None else fits:
                        last[end] = piece
        if last[-1] is None and any(c not in self.ids for c in text):
            return self._endings_with_unknown(text, before)
        return last

    def _endings_with_unknown(self, text: str, before: str) -> list[str | None]:
        """The same where characters occur that are no piece; each of those stands alone."""
        last: list[str | None] = [before]
        for end in range(1, len(text) + 1):
            starts = [s for s in range(max(0, end - self.longest), end) if last[s] is not None]
            last.append(next((text[s:end] for s in starts if (text[s:end] in self.ids or end - s == 1)
                              and self.stay_apart(last[s], text[s:end])), None))
        return last

    def path(self, text: str, before: str = "") -> bytes:
        """Ids along the best path over a word, traced back from its end, as bytes of 32-bit numbers."""
        last, end, found = self.endings(text, before), len(text), []
        while end:
            found.append(last[end])
            end -= len(last[end])
        found.reverse()
        return array("i", self.ids_of(found)).tobytes()

    def word(self, text: str) -> bytes:
        """Ids of one word, remembered for its next occurrence."""
        ids = self.known.get(text)
        if ids is None:
            if len(self.known) > CACHED_WORDS // 2:
                # Words that come again soon move over; the others are forgotten next time.
                self.known_before, self.known = self.known, {}
            ids = self.known[text] = self.known_before.get(text) or self.path(text)
        return ids

    def encode(self, marked: str, before: str = "") -> np.ndarray:
        """Ids of a text whose spaces are marked, given the piece in front of it."""
        words = self.words.findall(marked)
        head = self.path(words.pop(0), before) if before and words else b""
        word, get = self.word, self.known.get
        return np.frombuffer(head + b"".join([get(w) or word(w) for w in words]), np.int32)

    def decode(self, ids: list[int], is_first: bool = True) -> str:
        """The text of some ids; the space that encoding puts in front of a text is taken off again."""
        text = b"".join(map(self.names.__getitem__, ids))
        return (text[1:] if is_first and text[:1] == b" " else text).decode("utf-8", "replace")

    def transfer(self, before: str, body: str, after: str) -> dict[State, list[State]]:
        """Ways through a chunk: from each state at its start to the states at its end.

        A state is the piece that covers or touches a cut and the number of its
        characters beyond it.  ``before`` and ``after`` are the neighbouring
        characters that such pieces can reach.  States that are missing have
        weight minus infinity.
        """
        text, size = body + after, len(body)
        starts = [(0, "")] if not before else [
            (over, before[-back:] + text[:over]) for back in range(1, len(before) + 1)
            for over in range(min(len(text), self.longest - back) + 1)
            if before[-back:] + text[:over] in self.ids or back + over == 1]
        cuts = [m.start() for m in self.words.finditer(text) if 0 < m.start() < size]

        def ends(at: int, piece: str) -> list[State]:
            last = self.endings(text[at:], piece)
            return [(end - size, p) for end in range(size, len(text) + 1) if end >= at
                    for p in [last[end - at]] if p and (end - len(p) < size) and end > at] or ([(at - size, piece)] if at >= size else [])

        tail = ends(cuts[-1], "") if cuts else []
        found = {}
        for over, piece in starts:
            first = next((c for c in cuts if c >= over), None)
            if first is None:
                found[over, piece] = ends(over, piece)
            elif first == over or self.endings(text[over:first], piece)[-1] is not None:
                found[over, piece] = tail
        return found


def marked(text: str) -> str:
    """A text as the model sees it: a space in front, and all spaces marked."""
    return (" " + text).replace(" ", SPACE) if text else ""


def through(first: dict[State, list[State]], second: dict[State, list[State]]) -> dict[State, list[State]]:
    """The transfer of two neighbouring chunks together: the max-plus product of their matrices."""
    return {start: sorted({end for middle in middles for end in second.get(middle, [])}) for start, middles in first.items()}


def states_at_cuts(transfers: list[dict[State, list[State]]]) -> list[State]:
    """The state at the start of every chunk, and at the end, on the only path through all of them."""
    reached = [{(0, ""): [(0, "")]}]
    for transfer in transfers:
        reached.append(through(reached[-1], transfer))
    state = next(s for s in reached[-1][0, ""] if s[0] == 0)
    states = [state]
    for transfer, before in zip(reversed(transfers), reversed(reached[:-1])):
        state = next(s for s in before[0, ""] if state in transfer.get(s, []))
        states.append(state)
    return states[::-1]


def read_model(folder: str | None = None) -> bytes:
    """The model file in ``folder``, by default the one that the variable TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def held_model(model: bytes) -> PieceModel:
    """The model with the words it has met, kept in a Python worker from one task to the next."""
    return keep_in_worker(model, lambda: PieceModel(model))


def _value(item: pa.Scalar):
    """An Arrow value in Python; ids go through numpy, which is much faster than one by one."""
    return item.values.to_numpy().tolist() if item.type == ARROW["array<int>"] and item.is_valid else item.as_py()


def _per_batch(model, kind: str, work):
    """An Arrow function of columns that runs ``work(model, *values)`` for each row."""
    @F.arrow_udf(kind)
    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        pieces = held_model(model.value)
        for columns in batches:
            columns = columns if isinstance(columns, tuple) else (columns,)
            yield pa.array([work(pieces, *map(_value, row)) for row in zip(*columns)], ARROW[kind])

    return run


STATE = "struct<over:int,piece:string>"
WAYS = f"array<struct<start:{STATE},ends:array<{STATE}>>>"
_STATE = pa.struct([("over", pa.int32()), ("piece", pa.string())])
ARROW = {"array<int>": pa.list_(pa.int32()), "string": pa.string(),
         WAYS: pa.list_(pa.struct([("start", _STATE), ("ends", pa.list_(_STATE))])),
         "array<struct<before:string,body:string,after:string>>": pa.list_(pa.struct([(n, pa.string()) for n in ("before", "body", "after")]))}


def _cut(pieces: PieceModel, text: str, chunk: int) -> list[dict]:
    text, reach = marked(text), pieces.longest
    return [{"before": text[max(0, at - reach):at], "body": text[at:at + chunk], "after": text[at + chunk:at + chunk + reach]}
            for at in range(0, len(text), chunk)]


def _ways(pieces: PieceModel, before: str, body: str, after: str) -> list[dict]:
    as_dict = lambda s: {"over": s[0], "piece": s[1]}
    return [{"start": as_dict(s), "ends": [as_dict(e) for e in ends]} for s, ends in pieces.transfer(before, body, after).items()]


def _states(rows: pa.Table) -> pa.Table:
    """Combine the transfers of one document's chunks, in order."""
    rows = rows.sort_by("part")
    as_state = lambda s: (s["over"], s["piece"])
    transfers = [{as_state(w["start"]): [as_state(e) for e in w["ends"]] for w in ways} for ways in rows["ways"].to_pylist()]
    states = states_at_cuts(transfers)
    return pa.table({"row": rows["row"], "part": rows["part"], "start_over": pa.array([s[0] for s in states[:-1]], pa.int32()),
                     "start_piece": [s[1] for s in states[:-1]], "end_over": pa.array([s[0] for s in states[1:]], pa.int32())})


def encode_texts(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), folder: str | None = None,
                 chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``keep``, ``part`` and ``ids``: the SentencePiece ids of every text, as the model's library gives them.

    A text of up to ``chunk_chars`` characters is one row, with part 0.  A longer
    one has a row per chunk, whose ids follow one another by ``part``.  Its
    chunks are first solved for every state at their ends, then the states are
    joined up per document, and each chunk is traced back by itself.  Null and
    empty texts have no ids.  Repeated rows are kept; columns not in ``keep``
    are dropped.
    """
    spark = docs.sparkSession
    work_root(spark)
    bound_batches(spark)
    model = spark.sparkContext.broadcast(read_model(folder))
    kept = [F.col(f"`{c}`") for c in keep]
    is_long = F.coalesce(F.length(text) > chunk_chars, F.lit(False))
    whole = _per_batch(model, "array<int>", lambda pieces, t: pieces.encode(marked(t or "")))
    short = docs.where(~is_long).select(*kept, F.lit(0).alias("part"), whole(F.col(text)).alias("ids"))

    cut = _per_batch(model, "array<struct<before:string,body:string,after:string>>", lambda pieces, t: _cut(pieces, t, chunk_chars))
    chunks = (docs.where(is_long).select(F.struct(*kept).alias("kept"), F.monotonically_increasing_id().alias("row"), cut(F.col(text)).alias("chunks"))
              .select("kept", "row", F.posexplode("chunks").alias("part", "chunk")).select("kept", "row", "part", "chunk.*").checkpoint())
    ways = _per_batch(model, WAYS, _ways)("before", "body", "after")
    states = (chunks.select("row", "part", ways.alias("ways")).groupBy("row")
              .applyInArrow(_states, "row long, part int, start_over int, start_piece string, end_over int"))
    trace = _per_batch(model, "array<int>", lambda pieces, body, after, over, piece, end: pieces.encode((body + after)[over:len(body) + end], piece))
    long = (chunks.join(states, ["row", "part"])
            .select("kept.*", "part", trace("body", "after", "start_over", "start_piece", "end_over").alias("ids")))
    return short.union(long)


def decode_ids(ids: Column, part: Column, model) -> Column:
    """Text of each row of :func:`encode_texts`; ``model`` is the broadcast model file."""
    return _per_batch(model, "string", lambda pieces, i, p: pieces.decode(i, p == 0))(ids, part)


def encode_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """Ids of every document under ``base``, with the size and digest of the text they decode to."""
    encoded = encode_texts(spark.read.parquet(f"{base}/documents.parquet"))
    text = decode_ids(F.col("ids"), F.col("part"), spark.sparkContext.broadcast(read_model()))
    return (encoded.withColumn("text", text)
            .select("doc_id", "part", "ids", F.length("text").alias("n_chars"), F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")))
