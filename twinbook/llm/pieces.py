"""SentencePiece tokens that know which bytes of the original text they came from.

The model's compiled character map rewrites a text before it is split.  Here
the map is read from the model file and applied by longest prefix, noting for
every byte it writes the source byte it stands for.  The library then splits the
rewritten text as it is, and each piece is projected back onto the original.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinbook.llm.common import map_texts, read_table

#: How the library writes a space inside pieces.
SPACE = "▁".encode()


def character_map(blob: bytes) -> dict[bytes, bytes]:
    """The rewriting rules of a compiled character map.

    The blob is the size of a double-array trie, the trie, and the
    null-terminated replacements that its values point at.
    """
    if not blob:
        return {}
    size = int.from_bytes(blob[:4], "little")
    units = np.frombuffer(blob[4:4 + size], "<u4").tolist()
    words = blob[4 + size:]
    rules, open_nodes = {}, [(0, b"")]

    def children(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    while open_nodes:
        at, prefix = open_nodes.pop()
        base = at ^ children(units[at])
        if units[at] & 0x100:                                  # a rule ends here
            value = units[base] & 0x7FFFFFFF
            rules[prefix] = words[value:words.index(b"\0", value)]
        for byte in range(1, 256):
            if base ^ byte < len(units) and units[base ^ byte] & 0x800000FF == byte:
                open_nodes.append((base ^ byte, prefix + bytes([byte])))
    return rules


class PieceCodec:
    """Encodes and decodes with one SentencePiece model, given as the file's bytes."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as proto

        self.plain = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = proto.ModelProto.FromString(model)
        self.rules = character_map(spec.normalizer_spec.precompiled_charsmap)
        self.rules.update({p.piece.encode(): p.piece.encode() for p in spec.pieces
                           if p.type == proto.ModelProto.SentencePiece.USER_DEFINED})
        self.longest = max(map(len, self.rules), default=0)
        self.first = {k[0] for k in self.rules}
        self.trim = spec.normalizer_spec.remove_extra_whitespaces
        self.prefix = spec.normalizer_spec.add_dummy_prefix
        self.suffix = spec.trainer_spec.treat_whitespace_as_suffix
        self.space = SPACE if spec.normalizer_spec.escape_whitespaces else b" "
        spec.normalizer_spec.CopyFrom(proto.NormalizerSpec(
            name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False,
            escape_whitespaces=False))
        self.splitter = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        byte = proto.ModelProto.SentencePiece.BYTE
        self.width = np.array([1 if p.type == byte else len(p.piece.encode()) for p in spec.pieces])

    def mapped(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text after the character map, and the source offset of each byte and of the end."""
        if not self.rules:
            return text, np.arange(len(text) + 1)
        out, source, at = [], [], 0
        while at < len(text):
            size, new = 0, b""
            if text[at] in self.first:
                for size in range(min(self.longest, len(text) - at), 0, -1):
                    new = self.rules.get(text[at:at + size])
                    if new is not None:
                        break
                else:
                    size = 0
            if not size:                                       # no rule: one character as it is
                lead = text[at]
                size = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
                new = text[at:at + size]
            out.append(new)
            source += [at] * len(new)
            at += size
        return b"".join(out), np.array([*source, len(text)])

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text as the model sees it, and the source offset of each of its bytes and of the end."""
        data, source = self.mapped(text)
        if self.trim:                                          # no space at the start or after another
            space = np.frombuffer(data, np.uint8) == 32
            keep = ~(space & np.r_[True, space[:-1]][:len(space)])
            data, source = np.frombuffer(data, np.uint8)[keep].tobytes(), np.r_[source[:-1][keep], source[-1]]
        if not data:
            return data, source[-1:]
        if self.space != b" ":
            wide = np.where(np.frombuffer(data, np.uint8) == 32, len(self.space), 1)
            source = np.r_[np.repeat(source[:-1], wide), source[-1]]
            data = data.replace(b" ", self.space)
        if self.prefix and not self.suffix:
            data, source = self.space + data, np.r_[np.repeat(source[0], len(self.space)), source]
        while self.trim and data.endswith(self.space):
            data, source = data[:-len(self.space)], source[:-len(self.space)]
        if self.prefix and self.suffix:
            data, source = data + self.space, np.r_[source, np.repeat(source[-1], len(self.space))]
        return data, source

    def encode(self, texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids, and the first byte and the end of each piece in the original, for every text.

        The ids have the begin and end marks, whose spans are empty.
        """
        ready = [self.normalise(t) for t in texts]
        split = self.splitter.encode([data.decode() for data, _ in ready], num_threads=1)
        out = []
        for (data, source), pieces in zip(ready, split):
            ids = np.array(pieces, np.int64)
            ends = np.cumsum(self.width[ids]) if len(ids) else ids
            if len(ids) and (self.splitter.unk_id() in pieces or ends[-1] != len(data)):
                found = self.splitter.encode(data.decode(), return_type="proto").pieces
                ends = np.cumsum([len(p.surface.encode()) for p in found])
            cuts = source[np.r_[0, ends].astype(np.int64)]
            out.append((np.r_[self.plain.bos_id(), ids, self.plain.eos_id()].astype("<u4"),
                        np.r_[cuts[0], cuts].astype("<u4"), np.r_[cuts[0], cuts[1:], cuts[-1]].astype("<u4")))
        return out

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text of each list of ids, as the library's decode gives it."""
        return self.plain.decode([i.tolist() for i in ids], num_threads=1) if ids else []


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """One codec per model and process."""
    return PieceCodec(model)


def encode_pieces(docs: DataFrame, model_file: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with the tokens of every whole text.

    ``ids``, ``starts`` and ``ends`` hold one little-endian unsigned 32-bit
    integer per token: its id and its byte span in the text.  ``decoded`` is the
    text that the ids decode to.  A null text is an empty one, which has only
    the begin and end marks.  A column of ``keep`` named like a result is
    replaced.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def work(texts: list[bytes]):
        own = codec(model.value)
        found = own.encode(texts)
        ids, starts, ends = zip(*found)
        return ([x.tobytes() for x in ids], [x.tobytes() for x in starts], [x.tobytes() for x in ends],
                own.decode(ids))

    return map_texts(docs, work, "ids binary, starts binary, ends binary, decoded string", keep)


def piece_digests(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(read_table(spark, folder, "documents"), model_file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
        F.sha2(F.concat("starts", "ends"), 256).alias("spans_sha256"))
