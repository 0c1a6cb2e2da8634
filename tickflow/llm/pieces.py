"""SentencePiece encoding and decoding with a Viterbi search batched in numpy.

The search looks for the pieces with the greatest sum of scores. Words are
found once per batch and grouped by length: all words of one length advance
together, letter by letter. Hashes of their substrings probe the sorted hashes
of the vocabulary, and maxima over the possible last pieces leave pointers back.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickflow.llm.shared import read_documents, small_batches

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"  # stands for a blank in vocabulary files
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20
_ROWS = 1 << 12  # words searched together
_UNKNOWN_PENALTY = 10.0
# What every piece costs besides its rank. Byte-pair merging ends with few, long pieces; with this cost
# most words get the same pieces from the search.
_PIECE_COST = 8.0


@dataclass
class Vocabulary:
    """Pieces as arrays: sorted hashes with ids and scores, and the bytes of every id."""

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    unknown_score: float
    byte_ids: np.ndarray
    offsets: np.ndarray
    bytes: np.ndarray

    def __post_init__(self) -> None:
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.keys >> np.uint64(64 - _FILTER_BITS)] = True


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of consecutive runs, each ``lengths[i]`` long from ``starts[i]``."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a model file with byte fallback.

    A byte-pair model stores merge ranks instead of log probabilities. By
    Zipf's law a piece of rank r has a probability in proportion to 1 / r, so such
    ranks are scored as -log(r) less a constant.
    """
    model = SentencePieceProcessor(model_file=model_file)
    hashes, ids, scores, spelled, byte_ids = [], [], [], [], np.full(256, -1, np.int64)
    stored = np.array([model.get_score(i) for i in range(len(model))])
    ranked = bool(np.all(stored == np.round(stored)))
    with np.errstate(over="ignore"):
        for i in range(len(model)):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[1:-1], 16)] = i
                spelled.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                spelled.append(b"")
            else:
                text = piece.replace(BLANK, " ")
                if " " in text.lstrip(" "):
                    raise ValueError(f"piece {i} spans two words")
                value = np.uint64(0)
                for letter in _letters(text):
                    value = value * _BASE + letter + np.uint64(1)
                hashes.append(value)
                ids.append(i)
                scores.append(-np.log(2.0 - stored[i]) - _PIECE_COST if ranked else stored[i])
                spelled.append(text.encode())
    if (byte_ids < 0).any():
        raise ValueError("the vocabulary lacks byte pieces")
    order = np.argsort(np.array(hashes, np.uint64))
    return Vocabulary(
        keys=np.array(hashes, np.uint64)[order],
        ids=np.array(ids, np.int64)[order],
        scores=np.array(scores)[order],
        longest=max(len(spelled[i].decode()) for i in ids),
        unknown_score=min(scores) - _UNKNOWN_PENALTY,
        byte_ids=byte_ids,
        offsets=np.concatenate([[0], np.cumsum([len(s) for s in spelled])]),
        bytes=np.frombuffer(b"".join(spelled), np.uint8),
    )


def _search(letters: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Best pieces of words of one length (rows of ``letters``): flat ids and how many each word has.

    A letter outside the vocabulary is returned as -1 - its code point.
    """
    words, length = letters.shape
    letters = np.ascontiguousarray(letters.T)
    hashes = np.zeros((length + 1, words), np.uint64)
    for at in range(length):
        hashes[at + 1] = hashes[at] * _BASE + letters[at] + np.uint64(1)
    powers = np.cumprod(np.full(vocabulary.longest, _BASE))[:, None]
    best = np.zeros((length + 1, words))
    back = np.zeros((length + 1, words), np.int64)
    piece = np.zeros((length + 1, words), np.int64)
    columns = np.arange(words)
    for end in range(1, length + 1):
        reach = min(end, vocabulary.longest)
        # row k: the piece that starts k + 1 letters before the end
        parts = (hashes[end] - hashes[end - reach : end][::-1] * powers[:reach]).ravel()
        likely = np.flatnonzero(vocabulary.filter[parts >> np.uint64(64 - _FILTER_BITS)])
        probes = parts[likely]
        place = np.minimum(np.searchsorted(vocabulary.keys, probes), len(vocabulary.keys) - 1)
        hit = vocabulary.keys[place] == probes
        found = np.full(reach * words, -1)
        found[likely[hit]] = place[hit]
        found = found.reshape(reach, words)
        scores = np.where(found >= 0, vocabulary.scores[found], -np.inf)
        strange = found[0] < 0
        scores[0, strange] = vocabulary.unknown_score
        scores += best[end - reach : end][::-1]
        choice = scores.argmax(axis=0)
        best[end] = scores[choice, columns]
        back[end] = end - 1 - choice
        piece[end] = np.where(strange & (choice == 0), -1 - letters[end - 1].astype(np.int64), vocabulary.ids[found[choice, columns]])
    used = np.zeros((words, length + 1), bool)
    at = np.full(words, length)
    while (going := at > 0).any():
        used[columns[going], at[going]] = True
        at = np.where(going, back[at, columns], 0)
    return piece.T[used], used.sum(axis=1)


def encode(texts: pa.StringArray, vocabulary: Vocabulary) -> pa.ListArray:
    """Piece ids of whole texts. A blank is put before each, as decoding expects; null stays null."""
    spaced = pc.binary_join_element_wise(pa.scalar(""), pc.fill_null(texts, ""), " ")
    offsets = np.frombuffer(spaced.buffers()[1], np.int32)[spaced.offset : spaced.offset + len(spaced) + 1]
    data = np.frombuffer(spaced.buffers()[2] or b"", np.uint8)
    # a word begins with each text and at each blank after another letter; blanks in a row belong to the word after them
    begins = data == 32
    begins[1:] &= data[:-1] != 32
    begins[: offsets[0]] = begins[offsets[-1] :] = False
    begins[offsets[:-1]] = True
    starts = np.flatnonzero(begins)
    word_ends = np.append(starts, offsets[-1]).astype(np.int32)
    flat = pa.StringArray.from_buffers(len(starts), pa.py_buffer(word_ends), pa.py_buffer(data)).dictionary_encode()
    in_text = np.searchsorted(starts, offsets)
    words, codes = flat.dictionary, flat.indices.to_numpy(zero_copy_only=False)
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    letters = _letters("".join(words.to_pylist()))
    starts = np.cumsum(lengths) - lengths
    pools, owner, counts = [], [], []
    for length in np.unique(lengths[lengths > 0]):
        members = np.flatnonzero(lengths == length)
        for at in range(0, len(members), _ROWS):
            part = members[at : at + _ROWS]
            found, sizes = _search(letters[starts[part][:, None] + np.arange(length)], vocabulary)
            found, sizes = _spell_unknown(found, sizes, vocabulary)
            pools.append(found)
            owner.append(part)
            counts.append(sizes)
    size, first = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    if pools:
        owners, sizes = np.concatenate(owner), np.concatenate(counts)
        size[owners], first[owners] = sizes, np.cumsum(sizes) - sizes
    pool = np.concatenate(pools).astype(np.int32) if pools else np.empty(0, np.int32)
    tokens = pool[_ragged(first[codes], size[codes])]
    ends = np.concatenate([[0], np.cumsum(size[codes])])
    bounds = ends[in_text].astype(np.int32)
    empty = np.asarray(pc.equal(pc.fill_null(texts, ""), ""))
    if empty.any():  # an empty text has no pieces, not even the blank before it
        kept = np.repeat(~empty, np.diff(bounds))
        tokens, bounds = tokens[kept], np.concatenate([[0], np.cumsum(np.where(empty, 0, np.diff(bounds)))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(tokens), mask=pc.is_null(texts))


def _spell_unknown(ids: np.ndarray, sizes: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Replace letters outside the vocabulary by the pieces of their UTF-8 bytes."""
    strange = np.flatnonzero(ids < 0)
    if not len(strange):
        return ids, sizes
    known, which = np.unique(ids[strange], return_inverse=True)
    spelled = [vocabulary.byte_ids[list(chr(-1 - i).encode("utf-8", "surrogatepass"))] for i in known]
    widths = np.ones(len(ids), np.int64)
    widths[strange] = np.array([len(s) for s in spelled])[which]
    out = np.repeat(ids, widths)
    out[out < 0] = np.concatenate([spelled[w] for w in which])
    word = np.repeat(np.arange(len(sizes)), sizes)
    return out, np.bincount(word, weights=widths, minlength=len(sizes)).astype(np.int64)


def decode(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.StringArray:
    """Texts of lists of piece ids, without the blank that encoding puts first; null stays null."""
    flat = ids.flatten().to_numpy(zero_copy_only=False)
    lengths = np.diff(vocabulary.offsets)[flat]
    data = vocabulary.bytes[_ragged(vocabulary.offsets[flat], lengths)]
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(sizes)])]
    blank = np.zeros(len(data) + 1, bool)
    blank[ends[:-1]] = np.diff(ends) > 0
    keep = ~(blank[:-1] & (data == 32))
    bounds = np.concatenate([[0], np.cumsum(keep)])[ends].astype(np.int32)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data[keep])]
    texts = pa.StringArray.from_buffers(len(ids), buffers[1], buffers[2])
    return pc.if_else(pc.is_null(ids), pa.scalar(None, pa.string()), texts)


def encode_texts(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece ids of every row's whole text, proven by decoding them again.

    Returns the id, ``pieces``, ``n_pieces`` and ``restored`` (the pieces decode
    to exactly this text). A null text has null in all three, and an empty one has no
    pieces. Repeated rows each give a row, other columns are ignored, and an empty
    table gives an empty result. The model file
    (default: in the folder that TOKENIZER_DIR names) is read once, here.
    """
    vocabulary = load_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, 12 << 20):
            texts = batch.column(1)
            pieces = encode(texts, held.value)
            restored = pc.equal(decode(pieces, held.value), texts)
            columns = [batch.column(0), pieces, pc.list_value_length(pieces), restored]
            yield pa.RecordBatch.from_arrays(columns, ["id", "pieces", "n_pieces", "restored"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = f"id {rows.schema['id'].dataType.simpleString()}, pieces array<int>, n_pieces int, restored boolean"
    return rows.mapInArrow(run, kind).withColumnRenamed("id", id_col)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of all documents."""
    return encode_texts(read_documents(spark, data_dir))
