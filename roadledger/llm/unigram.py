"""Unigram segmentation (Kudo 2018) of Arrow batches with a SentencePiece vocabulary."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from roadledger.llm.double_array import DoubleArrayTrie

# SentencePiece's whitespace marker, its decoded text for an unknown ID, and its penalty for an
# out-of-vocabulary character.
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0


class UnigramModel:
    """Lossless tokenizer that picks the segmentation with the highest total log score.

    ``path`` points to a SentencePiece model with byte fallback. Text is not normalised. Markers in
    pieces match only spaces, so a literal marker in the text round-trips through byte fallback.
    """

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_file=path)
        ids = range(processor.get_piece_size())
        piece_bytes = [_piece_to_bytes(processor, piece_id) for piece_id in ids]
        byte_fallback = {
            piece_bytes[piece_id]: piece_id
            for piece_id in ids
            if processor.is_byte(piece_id)
        }
        if len(byte_fallback) != 256:
            raise ValueError(f"{path} has no byte fallback")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]

        self.scores = np.zeros(len(ids))
        self.scores[normal_ids] = _log_scores(
            np.array([processor.get_score(piece_id) for piece_id in normal_ids])
        )
        # Apply the penalty once per byte-fallback character, on its UTF-8 lead byte.
        lead_byte_ids = [
            piece_id
            for (byte,), piece_id in byte_fallback.items()
            if byte & 0xC0 != 0x80
        ]
        self.scores[lead_byte_ids] = self.scores.min() - UNKNOWN_PENALTY

        self._trie = DoubleArrayTrie(
            byte_fallback | {piece_bytes[piece_id]: piece_id for piece_id in normal_ids}
        )
        self._surfaces = pa.array(piece_bytes, pa.binary())
        self._unknown_id = processor.unk_id()
        self._prefix = (
            b" " if processor.normalize("a").startswith(SPACE_MARKER) else b""
        )
        self._splits = np.ones(1 << 16, bool)
        self._splits[
            [
                a << 8 | b
                for piece_id in normal_ids
                for a, b in pairwise(piece_bytes[piece_id])
            ]
        ] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode UTF-8 ``texts`` as lists of piece IDs, preserving nulls.

        Texts are split into segments, mostly words, at byte pairs that occur in no piece, since no
        piece can span them. Each distinct segment is encoded once.
        """
        prefixed_texts = [
            self._prefix + text if text else b"" for text in texts.to_pylist()
        ]
        text_offsets = _sizes_to_offsets([len(text) for text in prefixed_texts])
        data = np.frombuffer(b"".join(prefixed_texts), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._splits.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary).astype(np.int32)

        segments = _to_binary_array(data, segment_offsets).dictionary_encode()
        pieces = self._best_paths(segments.dictionary).take(segments.indices)
        offsets = pieces.offsets.take(np.searchsorted(segment_offsets, text_offsets))
        return pa.ListArray.from_arrays(offsets, pieces.values, mask=texts.is_null())

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode lists of piece IDs to text, returning None for null lists.

        Control pieces are dropped, null and unknown IDs become ``UNKNOWN_TEXT``, and invalid UTF-8
        becomes the replacement character.
        """
        flat_ids = ids.flatten().fill_null(self._unknown_id).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._unknown_id,
        )
        offsets = _sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        pieces = pa.ListArray.from_arrays(
            offsets, self._surfaces.take(valid_ids), mask=ids.is_null()
        )
        return [
            (
                None
                if text is None
                else text.removeprefix(self._prefix).decode(errors="replace")
            )
            for text in pc.binary_join(pieces, b"").to_pylist()
        ]

    def _best_paths(self, segments: pa.BinaryArray) -> pa.ListArray:
        """Run the Viterbi algorithm, vectorised across segments. Ties go to the longer piece."""
        if not len(segments):
            return pa.array([], pa.list_(pa.int32()))
        sizes = pc.binary_length(segments).to_numpy()
        segment_offsets = _sizes_to_offsets(sizes)
        data = np.frombuffer(segments.buffers()[2], np.uint8, segment_offsets[-1])
        pos_in_segment = np.arange(len(data), dtype=np.int32) - np.repeat(
            segment_offsets[:-1], sizes
        )

        # Build the lattice: all matching pieces, sorted by end position within their segment.
        matches = self._trie.matches(
            data, room=np.repeat(sizes, sizes) - pos_in_segment
        )
        starts, stops, ids = map(np.concatenate, zip(*matches))
        end_positions = pos_in_segment.take(stops - 1).astype(
            np.min_scalar_type(sizes.max())
        )
        order = np.argsort(end_positions, kind="stable")
        starts = starts.take(order)
        stops = stops.take(order)
        ids = ids.take(order)
        prev_nodes = np.where(pos_in_segment.take(starts), starts, 0)
        path_scores = self.scores.take(ids)

        best_scores = np.append(0.0, np.full(len(data), -np.inf))
        for low, high in pairwise(
            _sizes_to_offsets(np.bincount(end_positions)).tolist()
        ):
            path_scores[low:high] += best_scores[prev_nodes[low:high]]
            np.maximum.at(best_scores, stops[low:high], path_scores[low:high])

        best_edges = np.flatnonzero(path_scores == best_scores.take(stops))
        backpointers = np.zeros(len(best_scores), np.int64)
        np.maximum.at(backpointers, stops.take(best_edges), best_edges)
        on_path = np.zeros(len(best_scores), bool)
        nodes = segment_offsets[1:]
        while len(nodes):
            on_path[nodes] = True
            nodes = prev_nodes[backpointers[nodes]]
            nodes = nodes[nodes > 0]
        offsets = np.cumsum(on_path, dtype=np.int32)[segment_offsets]
        return pa.ListArray.from_arrays(offsets, ids[backpointers[on_path]])


def _piece_to_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    """Return the bytes that a piece decodes to."""
    if processor.is_byte(piece_id):
        return bytes([int(processor.id_to_piece(piece_id).strip("<>"), 16)])
    if processor.is_unknown(piece_id):
        return UNKNOWN_TEXT.encode()
    if processor.is_control(piece_id):
        return b""
    return processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ").encode()


def _log_scores(raw_scores: np.ndarray) -> np.ndarray:
    """Return the stored log probabilities, or derive them by Zipf's law from integer ranks."""
    if (raw_scores != np.round(raw_scores)).any():
        return raw_scores
    ranks = np.argsort(np.argsort(-raw_scores, kind="stable")) + 1.0
    # Round to float32, like stored scores, so that float64 sums can tie exactly.
    return (-np.log(ranks * (1 / ranks).sum())).astype(np.float32)


def _sizes_to_offsets(sizes) -> np.ndarray:
    return np.append(0, np.cumsum(sizes)).astype(np.int32)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
