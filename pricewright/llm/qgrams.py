"""Approximate passage matching within an edit budget, using a q-gram count filter on diagonal bands.

A passage of m characters that occurs with k edits retains at least m + 1 - q (k + 1) of its q-grams,
on k + 1 adjacent diagonals. A sliding window over each band of diagonals therefore only needs aligning
where it shares that many q-grams, and the filter has no false negatives (Rasmussen, Stoye and Myers,
"Efficient q-Gram Filters", 2006).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from pricewright.llm.batches import concat_ranges
from pricewright.llm.characters import code_points

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_POSITIONS_AT_ONCE = 1 << 16
_HITS_AT_ONCE = 1 << 21
_WINDOWS_AT_ONCE = 1 << 17
_BANDS_AT_ONCE = 1 << 12


class PassageIndex:
    """An inverted q-gram index over items of at least ``q`` characters.

    A *passage* is a whole item or, if ``passage_chars`` is set, any substring of at least that length.
    Passages of twice that length need no search, since one of their halves is also within the error rate.

    A band spans two *cells* of diagonals, so adjacent bands overlap by the largest edit budget. The text
    to search must be padded with ``margin`` zeros, which match nothing, at both ends and between documents.
    """

    def __init__(
        self,
        items: Sequence[str],
        q: int,
        error_rate: float,
        passage_chars: int | None = None,
    ):
        self.q = q
        self.lengths = np.array([len(item) for item in items])
        max_item_length = int(self.lengths.max())
        self._shortest = min(passage_chars or max_item_length, max_item_length)
        max_size = min(2 * self._shortest - 1, max_item_length)

        sizes = np.arange(max_size + 1)
        self._allowed = np.minimum(
            (sizes * error_rate + 1e-9).astype(int), sizes // q - 1
        )
        self._needed = sizes + 1 - q * (self._allowed + 1)
        # Among sizes with the same edit budget, the shortest matches wherever a longer one does.
        self._sizes = (
            self._shortest
            + np.unique(self._allowed[self._shortest :], return_index=True)[1]
        )
        self._least_needed = self._needed[
            np.minimum.outer(self._sizes, self.lengths)
        ].min(axis=0)
        self.budgets = self._allowed[np.minimum(self.lengths, max_size)]
        self._cell_bits = max(int(self.budgets.max()) - 1, 0).bit_length()
        self._band = 2 << self._cell_bits
        self.margin = max_size + 2 * self._band

        self._items = code_points("".join(items) + "\0" * max_size)
        self._item_starts = np.cumsum(self.lengths) - self.lengths
        self._offset_bits = max_item_length.bit_length()
        self._main_diagonal = max_item_length + self._band
        self._diagonal_bits = (
            self._main_diagonal + _POSITIONS_AT_ONCE + self.margin
        ).bit_length()
        item = np.arange(len(items)).repeat(self.lengths - q + 1)
        positions = concat_ranges(self._item_starts, self.lengths - q + 1)
        offset = positions - self._item_starts[item]
        self._slot_bits = min(len(offset).bit_length() + 4, 23)
        slots = self._slots(self._items)[positions]
        # Entries are bit-packed: adding a text position to the diagonal gives a hit's (item, diagonal, offset).
        diagonals = (item << self._diagonal_bits) + self._main_diagonal - offset
        self._entries = ((diagonals << self._offset_bits) + offset)[np.argsort(slots)]
        slot_counts = np.bincount(slots, minlength=1 << self._slot_bits)
        self._used = slot_counts > 0
        self._starts = np.concatenate([[0], np.cumsum(slot_counts)]).astype(np.int32)

    def search(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of (item, edits, start, end, offset) rows, one row per band and item offset.

        Each row is the best alignment of the shortest passage at that offset that is within its edit budget.
        """
        pending, count = [], 0
        for start in range(0, len(text), _POSITIONS_AT_ONCE):
            for windows in self._promising_windows(
                text, start, min(start + _POSITIONS_AT_ONCE, len(text))
            ):
                pending.append(windows)
                count += len(windows)
                if count >= _BANDS_AT_ONCE:
                    for batch in np.array_split(
                        np.vstack(pending), count // _BANDS_AT_ONCE
                    ):
                        yield self._align(text, batch)
                    pending, count = [], 0
        if count:
            yield self._align(text, np.vstack(pending))

    def _slots(self, text: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position to a slot. Collisions can only inflate the counts."""
        hashes = np.zeros(max(len(text) - self.q + 1, 0), np.uint32)
        for offset in range(self.q):
            hashes += text[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return (hashes >> (32 - self._slot_bits)).astype(np.intp)

    def _promising_windows(
        self, text: np.ndarray, start: int, stop: int
    ) -> Iterator[np.ndarray]:
        """Yield the windows that pass the q-gram filter, for matches beginning in [``start``, ``stop``)."""
        slots = self._slots(text[start : stop + self.margin])
        positions = np.flatnonzero(
            self._used.take(slots) & (text[start : start + len(slots)] != 0)
        )
        slots = slots[positions]
        starts = self._starts[slots]
        counts = self._starts[slots + 1] - starts
        if counts.sum() > _HITS_AT_ONCE and stop - start > self.margin:
            yield from self._promising_windows(text, start, (start + stop) // 2)
            yield from self._promising_windows(text, (start + stop) // 2, stop)
            return
        hits = self._entries[concat_ranges(starts, counts)] + (
            positions << self._offset_bits
        ).repeat(counts)
        hits.sort()
        cells = hits >> (self._offset_bits + self._cell_bits)
        # If a band has enough hits, the first of them lies in one of its two cells.
        lookahead = self._least_needed.min() - 1
        leading_cells = cells[: max(len(cells) - lookahead, 0)]
        leading_cells = np.unique(leading_cells[cells[lookahead:] - leading_cells <= 1])
        bands = np.union1d(leading_cells - 1, leading_cells)
        starts = np.searchsorted(cells, bands)
        hit_counts = np.searchsorted(cells, bands + 2) - starts
        item, diagonal = np.divmod(bands << self._cell_bits, 1 << self._diagonal_bits)
        diagonal += start - self._main_diagonal

        candidate_bands = np.flatnonzero(hit_counts >= self._least_needed[item])
        batch_size = max(_WINDOWS_AT_ONCE >> self._offset_bits, 1)
        for batch_start in range(0, len(candidate_bands), batch_size):
            batch = candidate_bands[batch_start : batch_start + batch_size]
            offsets = hits[concat_ranges(starts[batch], hit_counts[batch])] % (
                1 << self._offset_bits
            )
            windows = self._slide(
                item[batch], diagonal[batch], hit_counts[batch], offsets
            )
            yield windows[(start - self._band < windows[:, 3]) & (windows[:, 3] < stop)]

    def _slide(
        self,
        item: np.ndarray,
        diagonal: np.ndarray,
        hit_counts: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Return (item, offset, size, position) for the longest window at each offset that passes the filter.

        ``offsets`` holds the item offsets of the shared q-grams, concatenated by band, ``hit_counts`` per band.
        """
        lengths = self.lengths[item]
        band_starts = np.cumsum(lengths) - lengths
        is_hit = np.zeros(lengths.sum() + 1, bool)
        is_hit[band_starts.repeat(hit_counts) + offsets + 1] = True
        cum_hits = np.cumsum(is_hit)

        window_counts = np.maximum(lengths - self._shortest, 0) + 1
        band = np.arange(len(item)).repeat(window_counts)
        starts = concat_ranges(band_starts, window_counts)
        offset = starts - band_starts[band]
        remaining = lengths[band] - offset
        hits_before = cum_hits[starts]
        max_size = np.zeros_like(offset)
        for size in self._sizes:
            size = np.minimum(size, remaining)
            np.copyto(
                max_size,
                size,
                where=cum_hits[starts + size - self.q + 1] - hits_before
                >= self._needed[size],
            )
        candidates = np.flatnonzero(max_size)
        band = band[candidates]
        offset = offset[candidates]
        return np.column_stack(
            [item[band], offset, max_size[candidates], diagonal[band] + offset]
        )

    def _align(self, text: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Compute banded semi-global edit distance (free text ends), one passage character per step.

        Each state is encoded as the edit count times the band width, plus the alignment's starting diagonal.
        A window terminates early once a passage is within its edit budget, or no passage can be.
        """
        item, offset, size, position = windows.T
        max_size, width = int(size.max()), self._band
        item_chars = self._items[
            self._item_starts[item] + offset + np.arange(max_size)[:, None]
        ]
        text_chars = text[position + np.arange(max_size + width)[:, None]]
        diagonals = np.arange(width, dtype=np.min_scalar_type(self.margin * width))
        state = diagonals[:, None].repeat(len(windows), axis=1)
        min_length = np.minimum(self.lengths[item], self._shortest)
        max_edits = self._allowed[size]
        matches, window_ids, is_active = (
            [],
            np.arange(len(windows)),
            np.ones(len(windows), bool),
        )
        for length in range(1, max_size + 1):
            deletion_cost = state[1:] + width
            state += (text_chars[:width] != item_chars[0]) * diagonals.dtype.type(width)
            np.minimum(state[:-1], deletion_cost, out=state[:-1])
            for insertions in (
                1 << bit for bit in range(int(max_edits.max()).bit_length())
            ):
                np.minimum(
                    state[insertions:],
                    state[:-insertions] + insertions * width,
                    out=state[insertions:],
                )
            item_chars, text_chars = item_chars[1:], text_chars[1:]

            edits, start_diagonal = np.divmod(state.min(axis=0), width)
            is_match = (
                is_active
                & (length >= min_length[window_ids])
                & (edits <= self._allowed[length])
            )
            matched = window_ids[is_match]
            start = position[matched] + start_diagonal[is_match]
            end = position[matched] + state[:, is_match].argmin(axis=0)
            matches.append(
                np.column_stack(
                    [
                        item[matched],
                        edits[is_match],
                        start,
                        end + length,
                        offset[matched],
                    ]
                )
            )
            is_active &= (
                ~is_match
                & (length < size[window_ids])
                & (edits <= max_edits[window_ids])
            )
            if not is_active.any():
                break
            if 2 * is_active.sum() < len(window_ids):
                state, item_chars, text_chars, window_ids, is_active = (
                    arr.compress(is_active, axis=-1)
                    for arr in (state, item_chars, text_chars, window_ids, is_active)
                )
        return np.vstack(matches)
