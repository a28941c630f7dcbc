"""Encoding text into vocabulary pieces with the best total score, and decoding.

The vocabulary is that of a SentencePiece model file. A text is cut into the
pieces whose scores add up to the most. Models trained by merging pairs store
ranks instead of log probabilities; theirs are taken from the rank by Zipf's
law, ``-log(rank + 10)``.

Giant texts are cut into chunks that are encoded in parallel with the same
result. A piece may lie across the border of two chunks, so a border has one
state for each place, up to the longest piece, at which the first whole piece
after it may start. Each chunk gives a matrix of the best scores from every
state at its first border to every state at its last. Matrices are combined by
an associative product (maximum of sums), which gives the best state at each
border; every chunk is then encoded by itself between its two states.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass, field

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as model_format

from lakeloom.llm.arrow import map_texts
from lakeloom.llm.storage import stored

SPACE = "▁"  # stands for a space inside pieces
CHUNK = 32_768
AT_ONCE = 256  # texts whose pieces a task holds
UNKNOWN_PENALTY = 10.0


@dataclass
class PieceCodec:
    """Encodes and decodes with the vocabulary in ``model`` (the bytes of a model file)."""

    model: bytes
    encoder: sentencepiece.SentencePieceProcessor = field(init=False)
    scores: dict[str, float] = field(init=False)
    longest: int = field(init=False)
    unknown: float = field(init=False)

    def __post_init__(self):
        spec = model_format.ModelProto.FromString(self.model)
        kinds = model_format.ModelProto.SentencePiece
        if spec.trainer_spec.model_type == model_format.TrainerSpec.BPE:
            for rank, piece in enumerate(spec.pieces):
                if piece.type == kinds.NORMAL:
                    piece.score = -math.log(rank + 10)
        spec.trainer_spec.model_type = model_format.TrainerSpec.UNIGRAM
        spec.normalizer_spec.add_dummy_prefix = False  # added here, once for a whole text
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        usual = {p.piece: p.score for p in spec.pieces if p.type == kinds.NORMAL}
        self.scores = {piece.replace(SPACE, " "): score for piece, score in usual.items()}
        self.longest = max(map(len, self.scores))
        self.unknown = min(usual.values()) - UNKNOWN_PENALTY
        # Whether a piece always starts at a space that follows another character.
        self.cut_at_spaces = not any(" " in p.lstrip(" ") for p in self.scores)
        self.mark = [self.encoder.piece_to_id(f"<0x{b:02X}>") for b in SPACE.encode()]

    def __reduce__(self):
        return PieceCodec, (self.model,)

    def encode(self, text: str) -> np.ndarray:
        """Piece numbers of a whole text; empty for an empty text."""
        return self.encode_part(" " + text) if text else np.zeros(0, np.int32)

    def encode_part(self, part: str) -> np.ndarray:
        """Piece numbers of a part that starts and ends between pieces.

        The character that stands for spaces inside pieces is written as bytes.
        """
        first, *rest = (self.encoder.encode(p) for p in part.split(SPACE))
        return np.array(first + [i for ids in rest for i in self.mark + ids], np.int32)

    def decode(self, ids) -> str:
        """The text that ``encode`` was given."""
        return self.encoder.decode(np.asarray(ids).tolist())[1:] if len(ids) else ""

    def best_scores(self, text: str, starts: int, ends: int) -> np.ndarray:
        """Best scores from each of the first ``starts`` places to each of the last ``ends``."""
        best = np.full((len(text) + 1, starts), -np.inf)
        best[np.arange(starts), np.arange(starts)] = 0
        for end in range(1, len(text) + 1):
            options = [best[end], best[end - 1] + self.scores.get(text[end - 1], self.unknown)]
            for start in range(max(0, end - self.longest), end - 1):
                score = self.scores.get(text[start:end])
                if score is not None:
                    options.append(best[start] + score)
            best[end] = np.max(options, axis=0)
        return best[len(text) + 1 - ends :].T

    def transfer(self, chunk: str, size: int) -> np.ndarray:
        """The matrix of a chunk of ``size`` characters, followed by the next chunk's start.

        Where a piece must start at a space, all paths meet there. Only the parts
        before the first and after the last such space are then worked out: what
        lies between adds the same to every path and is left out.
        """
        states = min(self.longest, size + 1)
        after = min(self.longest, len(chunk) - size + 1)
        cuts = []
        if self.cut_at_spaces:
            cuts = [i for i in range(states, size) if chunk[i] == " " != chunk[i - 1]][:1]
            cuts += [i for i in range(size - 1, states - 1, -1) if chunk[i] == " " != chunk[i - 1]][:1]
        end = size + after - 1
        if not cuts:
            matrix = self.best_scores(chunk[:end], states, after)
        else:
            matrix = self.best_scores(chunk[: cuts[0]], states, 1) + self.best_scores(chunk[cuts[1] : end], 1, after)
        full = np.full((self.longest, self.longest), -np.inf)
        full[:states, :after] = matrix
        return full


def product(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Best scores through two (arrays of) matrices in turn; associative."""
    return np.max(first[..., :, :, None] + second[..., None, :, :], axis=-2)


def border_states(matrices: np.ndarray) -> np.ndarray:
    """The best state at each border of a text's chunks, first and last included.

    A parallel scan combines each matrix with those before it in a logarithmic
    number of rounds; the states are then read off from the end.
    """
    through, step = matrices.copy(), 1
    while step < len(through):
        through[step:] = product(through[:-step], through[step:])
        step *= 2
    states = np.zeros(len(matrices) + 1, np.int64)
    for i in range(len(matrices) - 1, 0, -1):
        states[i] = np.argmax(through[i - 1][0] + matrices[i][:, states[i + 1]])
    return states


def load_codec(model_file: str | None = None) -> PieceCodec:
    """The codec of a model file; by default the one in the folder ``TOKENIZER_DIR``."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        return PieceCodec(file.read())


def encode_texts(
    docs: DataFrame, codec: PieceCodec, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK
) -> DataFrame:
    """``(id_col, pieces)`` for every row: the piece numbers of the whole text.

    Null and empty texts have none. Texts of more than ``chunk`` characters are
    encoded in chunks, by several tasks; all but the last of these have to be
    longer than the longest piece.
    """
    if chunk <= codec.longest:
        raise ValueError(f"chunk must be more than {codec.longest} characters")
    giant = F.coalesce(F.char_length(text_col) > chunk, F.lit(False))
    usual = map_texts(docs.where(~giant), id_col, text_col, "pieces array<int>", lambda: lambda t: (codec.encode(t),), AT_ONCE)

    long_texts = docs.where(giant).select(
        F.col(id_col), F.uuid().alias("row"), F.concat(F.lit(" "), text_col).alias("text")
    )
    starts = F.sequence(F.lit(0), F.char_length("text") - 1, F.lit(chunk))
    parts = long_texts.select(id_col, "row", F.char_length("text").alias("n"), "text", F.posexplode(starts).alias("i", "start"))
    part = F.substring("text", F.col("start") + 1, F.lit(chunk + codec.longest))
    parts = stored(parts.select(id_col, "row", "n", "i", "start", part.alias("part")).repartition("row", "i"), "chunks")
    keyed = parts.select(F.struct("row", "i").alias("key"), "part")

    def transfer_of():
        return lambda part: (codec.transfer(part, min(chunk, len(part))).ravel(),)

    matrices = map_texts(keyed, "key", "part", "matrix array<double>", transfer_of).select("key.*", "matrix")

    def states_of(row_matrices):
        ordered = [m for _, m in sorted((r["i"], r["matrix"]) for r in row_matrices)]
        return border_states(np.array(ordered).reshape(-1, codec.longest, codec.longest)).tolist()

    states = F.udf(states_of, T.ArrayType(T.IntegerType()))
    of_text = matrices.groupBy("row").agg(F.collect_list(F.struct("i", "matrix")).alias("all"))
    borders = of_text.select("row", states("all").alias("states"))
    first = F.get("states", F.col("i"))
    end = F.least(F.lit(chunk), F.col("n") - F.col("start")) + F.get("states", F.col("i") + 1)
    own = parts.join(borders, "row").select(
        F.struct(id_col, "row", "i").alias("key"), F.substring("part", first + 1, end - first).alias("part")
    )
    done = map_texts(own, "key", "part", "pieces array<int>", lambda: lambda t: (codec.encode_part(t),), AT_ONCE)
    ordered = F.array_sort(F.collect_list(F.struct("key.i", "pieces")))
    whole = done.groupBy("key.row").agg(F.first(f"key.{id_col}").alias(id_col), ordered.alias("all"))
    return usual.union(whole.select(id_col, F.flatten("all.pieces")))


def decode_pieces(
    encoded: DataFrame, codec: PieceCodec, id_col: str = "doc_id", pieces_col: str = "pieces"
) -> DataFrame:
    """``(id_col, text)`` for every row; null or no pieces give an empty text."""
    return map_texts(encoded, id_col, pieces_col, "text string", lambda: lambda ids: (codec.decode(ids),), AT_ONCE)
