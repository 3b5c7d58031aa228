"""State machines for byte-level BPE: a bytes-to-tokens transducer and a streaming UTF-8 decoder."""

from os.path import commonprefix

Tokens = tuple[int, ...]

_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


class MergeTransducer:
    """Deterministic transducer that applies BPE merges byte by byte and emits tokens once they are unambiguous.

    A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own bytes
    (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). This gives an automaton that
    nondeterministically picks the start of the current token. It is determinised by tracking all candidates at once:
    a state is the pending input, and an arc (transition) emits the common token prefix of the active candidates.
    The output delay depends on the vocabulary, not on the input length.

    Arcs are compiled lazily and cached. The cache is cleared when it reaches ``max_arcs`` entries.
    """

    def __init__(self, ranks: dict[bytes, int], max_arcs: int = 200_000):
        if not all(byte in ranks for byte in _SINGLE_BYTES):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._spelling = {rank: token for token, rank in ranks.items()}
        self._token_starts = {
            token[:n] for token in ranks for n in range(1, len(token) + 1)
        }
        self._max_arcs = max_arcs
        self._arcs: dict[bytes, tuple[bytes, Tokens]] = {}
        self._final_outputs: dict[bytes, Tokens] = {b"": ()}
        self._neighbours: dict[Tokens, bool] = {}

    def feed(self, state: bytes, data: bytes) -> tuple[bytes, list[int]]:
        """Consume ``data`` and return the new state and the emitted tokens. The initial state is empty."""
        tokens, get_cached_arc = [], self._arcs.get
        for byte in data:
            pending = state + _SINGLE_BYTES[byte]
            state, emitted = get_cached_arc(pending) or self._compile_arc(pending)
            tokens += emitted
        return state, tokens

    def finish(self, state: bytes) -> Tokens:
        """Return the remaining tokens to emit if the input ends in this state."""
        tokens = self._final_outputs.get(state)
        if tokens is None:
            candidates = (
                self.finish(state[:start]) + (self._ranks[state[start:]],)
                for start in range(len(state))
                if state[start:] in self._ranks
            )
            tokens = self._final_outputs[state] = next(
                ids for ids in candidates if self._is_stable(ids[-2:])
            )
        return tokens

    def encode(self, piece: bytes) -> list[int]:
        """Encode one match of the pre-tokenization pattern. A piece that is in the vocabulary is never split."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        state, tokens = self.feed(b"", piece)
        tokens += self.finish(state)
        return tokens

    def _compile_arc(self, pending: bytes) -> tuple[bytes, Tokens]:
        if len(self._arcs) >= self._max_arcs:
            self._arcs.clear()
            self._final_outputs = {b"": ()}
        candidates = [
            self.finish(pending[:i])
            for i in range(len(pending))
            if pending[i:] in self._token_starts
        ]
        emitted = commonprefix(candidates)
        n_consumed = sum([len(self._spelling[token]) for token in emitted])
        arc = self._arcs[pending] = pending[n_consumed:], emitted
        return arc

    def _is_stable(self, tokens: Tokens) -> bool:
        """Check whether applying BPE merges to the bytes of one or two tokens reproduces those tokens."""
        stable = self._neighbours.get(tokens)
        if stable is None:
            if len(self._neighbours) >= self._max_arcs:
                self._neighbours = {}
            token_bytes = [self._spelling[token] for token in tokens]
            stable = self._neighbours[tokens] = (
                self._merge(b"".join(token_bytes)) == token_bytes
            )
        return stable

    def _merge(self, data: bytes) -> list[bytes]:
        parts = [_SINGLE_BYTES[byte] for byte in data]
        get_rank = self._ranks.get
        while merges := [
            (rank, i)
            for i in range(len(parts) - 1)
            if (rank := get_rank(parts[i] + parts[i + 1])) is not None
        ]:
            i = min(merges)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts


# Transition table for well-formed UTF-8: each state's valid byte ranges and their target states.
_UTF8_TRANSITION_RANGES = {
    "ready": (
        (0xC2, 0xDF, "one more"),
        (0xE0, 0xE0, "after E0"),
        (0xE1, 0xEC, "two more"),
        (0xED, 0xED, "after ED"),
        (0xEE, 0xEF, "two more"),
        (0xF0, 0xF0, "after F0"),
        (0xF1, 0xF3, "three more"),
        (0xF4, 0xF4, "after F4"),
    ),
    "one more": ((0x80, 0xBF, "ready"),),
    "two more": ((0x80, 0xBF, "one more"),),
    "three more": ((0x80, 0xBF, "two more"),),
    "after E0": ((0xA0, 0xBF, "one more"),),
    "after ED": ((0x80, 0x9F, "one more"),),
    "after F0": ((0x90, 0xBF, "two more"),),
    "after F4": ((0x80, 0x8F, "two more"),),
}
_UTF8_TRANSITIONS = {
    (state, byte): target
    for state, arcs in _UTF8_TRANSITION_RANGES.items()
    for low, high, target in arcs
    for byte in range(low, high + 1)
}


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder. Tokens may end mid-character, so incomplete sequences are buffered.

    Malformed bytes are replaced with U+FFFD. The output does not depend on how the input is chunked.
    """

    def __init__(self):
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Consume ``data`` and return the newly completed characters."""
        data = self._held + data
        state, character_start = "ready", len(data)
        # UTF-8 is self-synchronising, so the last three bytes determine the state.
        for i in range(max(len(data) - 3, 0), len(data)):
            if state == "ready" or (state, data[i]) not in _UTF8_TRANSITIONS:
                state, character_start = "ready", i
            state = _UTF8_TRANSITIONS.get((state, data[i]), "ready")
        decode_end = len(data) if state == "ready" else character_start
        self._held = data[decode_end:]
        return data[:decode_end].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer, treating an incomplete trailing character as malformed."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")
