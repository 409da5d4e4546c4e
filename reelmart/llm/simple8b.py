"""Simple-8b encoding of 32-bit ids, with escapes and a block index.

See Anh and Moffat, "Index compression using 64-bit words" (2010). Each word has a selector in its
top four bits and 1 to 240 equal-width slots in the other sixty, least significant first. A slot
stores an id plus one. Zero is the escape code: the id is read from a separate list, so that a rare
large id does not widen neighbouring slots. Every block of IDS_PER_BLOCK ids starts a new word.

Segment layout (little-endian):

    magic     4 bytes, "S8B1"
    count     uint32, the number of ids
    index     uint32 word and escape offsets for each block, followed by the two totals
    words     uint64
    escapes   uint32
"""

import numpy as np

MAGIC = b"S8B1"
IDS_PER_BLOCK = 1024
MAX_ESCAPED_FRACTION = 1 / 32

# Slot count and bit width, indexed by selector.
SLOTS_PER_WORD = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS_PER_SLOT = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_TOO_WIDE = 255


def encode(ids: np.ndarray) -> bytes:
    values = ids.astype(np.uint64) + np.uint64(1)
    widths = np.frexp(values)[1].astype(np.uint8)
    escaped = np.flatnonzero(widths > _max_unescaped_width(widths))
    values[escaped] = widths[escaped] = 0

    starts, selectors = _choose_words(widths)
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        offsets = starts[word_indices]
        packed = words[word_indices]
        for slot in range(SLOTS_PER_WORD[selector] if BITS_PER_SLOT[selector] else 0):
            packed |= values[offsets + slot] << np.uint64(
                slot * BITS_PER_SLOT[selector]
            )
        words[word_indices] = packed

    block_offsets = np.arange(_count_blocks(len(ids)) + 1) * IDS_PER_BLOCK
    index = np.stack(
        [
            np.searchsorted(starts, block_offsets),
            np.searchsorted(escaped, block_offsets),
        ],
        axis=1,
    )
    sections = [np.array(len(ids), "<u4"), index.astype("<u4"), words.astype("<u8")]
    return b"".join(
        [
            MAGIC,
            *(section.tobytes() for section in [*sections, ids[escaped].astype("<u4")]),
        ]
    )


def decode(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the ids at positions [start, stop), reading only the blocks that contain them."""
    if segment[:4] != MAGIC:
        raise ValueError("Not a Simple-8b segment")
    n_ids = int.from_bytes(segment[4:8], "little")
    index = np.frombuffer(segment, "<u4", 2 * (_count_blocks(n_ids) + 1), 8).reshape(
        -1, 2
    )
    words = np.frombuffer(segment, "<u8", index[-1, 0], 8 + index.nbytes)
    escapes = np.frombuffer(
        segment, "<u4", index[-1, 1], 8 + index.nbytes + words.nbytes
    )
    stop = n_ids if stop is None else min(stop, n_ids)
    start = min(start, stop)
    (first_word, first_escape), (end_word, end_escape) = index[
        [start // IDS_PER_BLOCK, _count_blocks(stop)]
    ]

    words = words[first_word:end_word]
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    ends = np.cumsum(SLOTS_PER_WORD[selectors])
    values = np.zeros(ends[-1] if len(ends) else 0, np.int64)
    for selector in np.unique(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        offsets = ends[word_indices] - SLOTS_PER_WORD[selector]
        packed = words[word_indices]
        width = int(BITS_PER_SLOT[selector])
        for slot in range(SLOTS_PER_WORD[selector] if width else 0):
            values[offsets + slot] = (packed >> np.uint64(slot * width)) & np.uint64(
                (1 << width) - 1
            )

    ids = (values - 1).astype("<u4")
    ids[values == 0] = escapes[first_escape:end_escape]
    block_start = start - start % IDS_PER_BLOCK
    return ids[start - block_start : stop - block_start]


def _count_blocks(n_ids: int) -> int:
    return -(-n_ids // IDS_PER_BLOCK)


def _max_unescaped_width(widths: np.ndarray) -> int:
    """Return the smallest slot width that escapes at most MAX_ESCAPED_FRACTION of the ids."""
    cumulative_counts = np.cumsum(np.bincount(widths, minlength=BITS_PER_SLOT[-1] + 1))[
        BITS_PER_SLOT
    ]
    return BITS_PER_SLOT[
        np.argmax(cumulative_counts >= len(widths) * (1 - MAX_ESCAPED_FRACTION))
    ]


def _choose_words(widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start offset and selector, greedily packing as many ids as possible.

    Selection is sequential within a block, so it is vectorized across blocks.
    """
    n_ids = len(widths)
    n_blocks = _count_blocks(len(widths))
    stride = IDS_PER_BLOCK + 1
    padded = np.full(n_blocks * IDS_PER_BLOCK, _TOO_WIDE, np.uint8)
    padded[:n_ids] = widths
    # End each block with a sentinel too wide for any slot, so no word crosses a block boundary.
    terminated = np.insert(
        padded.reshape(n_blocks, IDS_PER_BLOCK), IDS_PER_BLOCK, _TOO_WIDE, axis=1
    ).ravel()

    best_selectors = np.full(len(terminated), len(SLOTS_PER_WORD), np.uint8)
    window_max, window_size = terminated.copy(), 1
    for selector in reversed(range(len(SLOTS_PER_WORD))):
        while window_size < SLOTS_PER_WORD[selector]:
            step = min(window_size, SLOTS_PER_WORD[selector] - window_size)
            window_max[:-step] = np.maximum(window_max[:-step], window_max[step:])
            window_size += step
        fits = window_max <= BITS_PER_SLOT[selector]
        if not fits.any():
            break
        best_selectors -= fits

    is_start = np.zeros(len(terminated), bool)
    positions = np.arange(n_blocks) * stride
    while len(positions):
        is_start[positions] = True
        positions = positions + SLOTS_PER_WORD[best_selectors[positions]]
        positions = positions[terminated[positions] != _TOO_WIDE]
    starts = np.flatnonzero(is_start)
    return starts - starts // stride, best_selectors[starts]
