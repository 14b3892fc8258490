"""Seeded Poisson(1) bootstrap weights for each row and tree.

The generator is WELL19937c (Panneton, L'Ecuyer and Matsumoto, 2006), seeded as in MLlib so that the
same seed produces the same forest. Each output word depends on the previous one. To vectorize it
with NumPy, the stream is split into contiguous segments (*lanes*) that are computed in parallel,
with start states found by jump-ahead (Haramoto et al., 2008). Each jump is a polynomial over GF(2).
"""

import math
from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MAX_LANES = 500
MAX_LANE_WORDS = 2**18
# Below this many words, jump-ahead is slower than stepping the generator sequentially.
MIN_JUMP_AHEAD_WORDS = 2**16
# A draw uses four words on average; the headroom usually avoids a refill for the last few draws.
_WORDS_PER_DRAW = 4.3
# A state consists of this many history words, oldest first, followed by the latest output.
_HISTORY_WORDS = 623
_STATE_BYTES = 4 * (_HISTORY_WORDS + 1)
_STATE_BITS = 8 * _STATE_BYTES
# Apart from the latest output, a step only reads words that are more than this many steps old.
_STEPS_PER_BATCH = 64
_CHUNK_WORDS = 512
_KNUTH_THRESHOLD = math.exp(-1)


def _memoize(function: Callable) -> Callable:
    """Cache results by argument. ``functools.cache`` would make executors import this package."""
    cache = {}

    def wrapper(*args):
        if args not in cache:
            cache[args] = function(*args)
        return cache[args]

    return wrapper


class PoissonSampler:
    """An unbounded stream of Poisson(1) draws. ``n_expected`` only affects the batch size."""

    def __init__(self, seed: int, n_expected: int):
        words = [seed >> 32 & 0xFFFFFFFF, seed & 0xFFFFFFFF]
        for i in range(2, _HISTORY_WORDS + 1):
            signed = (words[-2] ^ 2**31) - 2**31
            words.append((1812433253 * (signed ^ signed >> 30) + i) & 0xFFFFFFFF)
        self._state = np.array(words[::-1], np.uint32)
        self._n_expected = n_expected
        self._draws = np.empty(0, np.uint8)
        # The incomplete draw carried over from the last lane: the product and count of its uniforms.
        self._product, self._n_open = 1.0, 0

    def take(self, n_draws: int) -> np.ndarray:
        while len(self._draws) < n_draws:
            self._refill(max(n_draws, self._n_expected) - len(self._draws))
        draws, self._draws = np.split(self._draws, [n_draws])
        self._n_expected -= n_draws
        return draws

    def _refill(self, n_draws: int) -> None:
        n_chunks = math.ceil(n_draws * _WORDS_PER_DRAW / _CHUNK_WORDS)
        lane_words = n_words = n_chunks * _CHUNK_WORDS
        if n_words >= MIN_JUMP_AHEAD_WORDS:
            # One jump costs about as much as advancing all lanes by a few hundred steps.
            lane_words = min(MAX_LANE_WORDS, 2 ** ((n_words * 256).bit_length() // 2))
        draws = [self._draws]
        for lane in self._ends(
            min(MAX_LANES, math.ceil(n_words / lane_words)), lane_words
        ):
            end_indices = np.flatnonzero(lane)
            draws.append(
                np.diff(end_indices, prepend=-1 - self._n_open).astype(np.uint8) - 1
            )
            self._n_open = len(lane) - 1 - end_indices[-1]
        self._draws = np.concatenate(draws)

    def _ends(self, n_lanes: int, lane_words: int) -> np.ndarray:
        """Advance the generator and return a per-lane mask of the uniforms that end a draw."""
        states = _compute_lane_states(self._state, n_lanes, lane_words)
        products = np.ones(n_lanes)
        end_mask = np.empty(
            (n_lanes, lane_words // _CHUNK_WORDS, _CHUNK_WORDS // 2), bool
        )
        for chunk in range(end_mask.shape[1]):
            history, outputs = _advance_generator(states, _CHUNK_WORDS)
            states = np.vstack([history[-_HISTORY_WORDS:], outputs[-1]])
            uniforms = np.vstack(
                [_words_to_uniforms(words) for words in np.vsplit(outputs[1:], 4)]
            )
            end_mask[:, chunk] = _apply_knuth_method(products, uniforms).T
            if chunk == 0:
                first_uniforms = uniforms
        # Each lane continues the previous lane's last draw, so recompute its first chunk. A uniform
        # below the threshold always ends a draw; the probability of a chunk with none is < 1e-50.
        end_mask[:, 0] = _apply_knuth_method(
            np.append(self._product, products[:-1]), first_uniforms
        ).T
        self._state, self._product = states[:, -1], products[-1]
        return end_mask.reshape(n_lanes, -1)


def _apply_knuth_method(products: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
    """Mark where each draw ends under Knuth's method, updating ``products`` in place.

    A draw ends when its running product falls below the threshold, which resets the product to 1.
    """
    end_mask = np.empty(uniforms.shape, bool)
    for step_uniforms, is_end in zip(uniforms, end_mask):
        products *= step_uniforms
        np.maximum(
            products, np.less(products, _KNUTH_THRESHOLD, out=is_end), out=products
        )
    return end_mask


def _words_to_uniforms(words: np.ndarray) -> np.ndarray:
    """Temper the output words and combine each pair of rows into uniforms in [0, 1)."""
    words = words ^ ((words << 7) & 0xE46E1700)
    words ^= (words << 15) & 0x9B868000
    high_bits = (words >> 6).view(np.int32)
    return high_bits[::2] * 2.0**-26 + high_bits[1::2] * 2.0**-52


def _advance_generator(
    states: np.ndarray, n_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Advance each column of ``states`` and return the history and the untempered outputs."""
    history = np.empty((_HISTORY_WORDS + n_steps, states.shape[1]), np.uint32)
    outputs = np.empty((1 + n_steps, states.shape[1]), np.uint32)
    history[:_HISTORY_WORDS], outputs[0] = states[:-1], states[-1]
    # On short rows, converting a Python int costs NumPy more than the shift itself.
    shift_9, shift_21, shift_25 = (np.array(bits, np.uint32) for bits in (9, 21, 25))
    for step in range(0, n_steps, _STEPS_PER_BATCH):
        new_words, lag_70, lag_179, lag_449, lag_622, lag_623 = (
            history[_HISTORY_WORDS + step - lag :][:_STEPS_PER_BATCH]
            for lag in (0, 70, 179, 449, 622, 623)
        )
        term_1 = lag_70 ^ (lag_70 >> 27)
        term_2 = (lag_179 >> 9) ^ lag_449 ^ (lag_449 >> 1)
        combined = term_1 ^ term_2
        prev_outputs = outputs[step:][:_STEPS_PER_BATCH]
        next_outputs = outputs[step + 1 :][:_STEPS_PER_BATCH]
        next_outputs[:] = (lag_623 & 0x80000000) | (lag_622 & 0x7FFFFFFF)
        next_outputs ^= (term_1 << 9) ^ (term_2 << 21) ^ (combined >> 21)
        for word, next_word in zip(prev_outputs, next_outputs):
            next_word ^= (word << shift_9) ^ ((word ^ (word << shift_25)) >> shift_21)
        new_words[:] = combined ^ prev_outputs ^ (prev_outputs << 25)
    return history, outputs


def _compute_lane_states(
    state: np.ndarray, n_lanes: int, lane_words: int
) -> np.ndarray:
    """Return the start state of each lane.

    Each is the XOR of the upcoming states selected by its jump polynomial's coefficients.
    """
    if n_lanes == 1:
        return state[:, None]
    history, outputs = (
        words.ravel() for words in _advance_generator(state[:, None], _STATE_BITS)
    )
    words = np.concatenate([history, outputs])
    xor_table = np.zeros((256, len(words)), np.uint32)
    for bit in range(8):
        np.bitwise_xor(
            xor_table[: 2**bit],
            np.roll(words, -bit),
            out=xor_table[2**bit : 2 ** (bit + 1)],
        )
    jumps = _compute_jump_polynomials(lane_words, (n_lanes - 2).bit_length())[
        : n_lanes - 1
    ]
    states = [state]
    steps = np.arange(0, _STATE_BITS, 8)
    for chunk in _split_into_chunks(jumps):
        lane_history = np.zeros((len(chunk), _HISTORY_WORDS), np.uint32)
        for step, coefficients in zip(steps.tolist(), chunk.T):
            lane_history ^= xor_table[coefficients, step : step + _HISTORY_WORDS]
        latest_output = np.bitwise_xor.reduce(
            xor_table[chunk, len(history) + steps], axis=1
        )
        states.append(np.column_stack([lane_history, latest_output]))
    return np.vstack(states).T


@_memoize
def _compute_jump_polynomials(n_words: int, n_doublings: int) -> np.ndarray:
    """Return the jump polynomials ``x**(k * n_words)`` as bytes, for k = 1 to ``2**n_doublings``."""
    if n_doublings:
        first_half = _compute_jump_polynomials(n_words, n_doublings - 1)
        second_half = (
            _multiply_polynomials_mod(chunk, first_half[-1])
            for chunk in _split_into_chunks(first_half)
        )
        return np.vstack([first_half, *second_half])
    if n_words < _STATE_BITS:
        return _build_multiplication_table(1 << n_words)[1:2, :-1]
    half_jump = _compute_jump_polynomials(n_words // 2, 0)
    return _multiply_polynomials_mod(half_jump, half_jump[0])


def _split_into_chunks(jumps: np.ndarray) -> list[np.ndarray]:
    return np.array_split(jumps, math.ceil(len(jumps) / 64))


def _multiply_polynomials_mod(
    polynomials: np.ndarray, factor: np.ndarray
) -> np.ndarray:
    """Multiply each row by ``factor``, modulo the generator's characteristic polynomial."""
    multiples = _build_multiplication_table(int.from_bytes(factor, "little"))
    reductions = _build_multiplication_table(_compute_characteristic_polynomial())
    reductions = reductions[reductions[:, -1].argsort()]
    products = np.zeros((len(polynomials), 2 * _STATE_BYTES), np.uint8)
    for i in reversed(range(_STATE_BYTES)):
        window = products[:, i : i + _STATE_BYTES + 1]
        window ^= multiples.take(polynomials[:, i], axis=0)
        window ^= reductions.take(window[:, -1], axis=0)
    return products[:, :_STATE_BYTES]


def _build_multiplication_table(polynomial: int) -> np.ndarray:
    """Return the product of ``polynomial`` with every 8-bit polynomial, as rows of bytes."""
    multiples = [0]
    for shifted in (polynomial << bit for bit in range(8)):
        multiples += [multiple ^ shifted for multiple in multiples]
    table_bytes = b"".join(
        multiple.to_bytes(_STATE_BYTES + 1, "little") for multiple in multiples
    )
    return np.frombuffer(table_bytes, np.uint8).reshape(256, -1)


@_memoize
def _compute_characteristic_polynomial() -> int:
    """Find an output bit's recurrence with Berlekamp-Massey, padded to the state size."""
    _, outputs = _advance_generator(
        np.ones((_HISTORY_WORDS + 1, 1), np.uint32), 2 * _STATE_BITS
    )
    current = 1
    previous = 1
    length = 0
    shift = 0
    sequence = 0
    for i, bit in enumerate((outputs.ravel() & 1).tolist()):
        sequence, shift = sequence << 1 | bit, shift + 1
        if (current & sequence).bit_count() & 1:
            corrected = current ^ (previous << shift)
            if 2 * length <= i:
                previous = current
                length = i + 1 - length
                shift = 0
            current = corrected
    return int(f"{current:0{_STATE_BITS + 1}b}"[::-1], 2)
