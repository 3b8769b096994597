"""The attack grammar, composed from five weighted finite-state transducers.

Each transition consumes a word class and emits a word class and a weight. Composition feeds each
transducer's output into the next and multiplies the weights. For example, the insult in "he said
you are not an idiot" is upweighted for having a target, and downweighted for both negation and
reported speech.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

# Word and punctuation classes: PAUSE is a comma, END ends a clause, and BREAK also ends a line.
# ATTACK is an output-only symbol.
SYMBOLS = range(14)
OTHER, INSULT, SPEAKER, INTENT, HARM, TARGET, SELF, NEGATION, REPORT = SYMBOLS[:9]
QUOTE, PAUSE, END, BREAK, ATTACK = SYMBOLS[9:]

# Scope of a negation, target or intent, in words.
_CONTEXT_WINDOW = 3
_NEGATED = 0.03
_REPORTED = 0.05
_AIMED = 3.0
_THREATENED = 5.0

# A verb in the first two words of a clause may be an imperative.
_SENTENCE_START_STATE = END, 2

Transition = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """``arcs[state][symbol]`` is ``(next_state, output, weight)``. The initial state is 0."""

    arcs: tuple[tuple[tuple[int, int, float], ...], ...]

    @classmethod
    def from_rule(
        cls, start_state: Hashable, transition_fn: Callable[[Hashable, int], Transition]
    ) -> Transducer:
        """Enumerate the states reachable from ``start_state`` and build the transition table."""
        states = [start_state]
        state_ids = {start_state: 0}
        arcs = []
        while len(arcs) < len(states):
            transitions = [
                transition_fn(states[len(arcs)], symbol) for symbol in SYMBOLS
            ]
            for next_state, _, _ in transitions:
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
            arcs.append(
                tuple(
                    (state_ids[next_state], output, weight)
                    for next_state, output, weight in transitions
                )
            )
        return cls(tuple(arcs))

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer that feeds this transducer's output into ``other``."""

        def transition_fn(states: tuple[int, int], symbol: int) -> Transition:
            next_state, intermediate, weight = self.arcs[states[0]][symbol]
            other_next_state, output, other_weight = other.arcs[states[1]][intermediate]
            return (next_state, other_next_state), output, weight * other_weight

        return Transducer.from_rule((0, 0), transition_fn)

    def run(self, symbols: Iterable[int]) -> Iterator[tuple[int, float]]:
        """Yield the output symbol and weight for each input symbol."""
        state, arcs = 0, self.arcs
        for symbol in symbols:
            state, output, weight = arcs[state][symbol]
            yield output, weight


def build_grammar_transducers() -> list[Transducer]:
    """Build the insult, target, threat, negation and reported speech transducers, in that order."""
    rules = (
        (None, _insult_transition),
        (0, _target_transition),
        (_SENTENCE_START_STATE, _threat_transition),
        (0, _negation_transition),
        ("own", _reported_speech_transition),
    )
    return [
        Transducer.from_rule(start_state, transition_fn)
        for start_state, transition_fn in rules
    ]


def build_attack_grammar() -> Transducer:
    return reduce(Transducer.compose, build_grammar_transducers())


def _insult_transition(state: None, symbol: int) -> Transition:
    return state, ATTACK if symbol == INSULT else symbol, 1.0


def _target_transition(reach: int, symbol: int) -> Transition:
    """Upweight insults in the window after a mention of the addressee. Each renews the window."""
    if symbol == ATTACK and reach:
        return _CONTEXT_WINDOW, symbol, _AIMED
    return (
        (
            _CONTEXT_WINDOW
            if symbol in (TARGET, SELF)
            else _decrement_window(reach, symbol)
        ),
        symbol,
        1.0,
    )


def _threat_transition(state: tuple[int, int], symbol: int) -> Transition:
    """Emit ``ATTACK`` for the sequence speaker, intent, harm verb, target.

    Each must be within the context window of the previous one. Self-harm imperatives also match.
    """
    expected, reach = state
    if symbol in (QUOTE, PAUSE, END, BREAK):
        return _SENTENCE_START_STATE, symbol, 1.0
    if symbol == SPEAKER:
        return (INTENT, _CONTEXT_WINDOW), symbol, 1.0
    if symbol == INTENT and expected in (INTENT, HARM):
        return (HARM, _CONTEXT_WINDOW), symbol, 1.0
    if symbol == HARM and expected in (HARM, END):
        return (TARGET, _CONTEXT_WINDOW) if expected == HARM else (SELF, 1), symbol, 1.0
    if (expected, symbol) in ((TARGET, TARGET), (TARGET, SELF), (SELF, SELF)):
        return (OTHER, 0), ATTACK, _THREATENED
    reach = (
        0 if (expected, symbol) == (END, TARGET) else _decrement_window(reach, symbol)
    )
    return (expected if reach else OTHER, reach), symbol, 1.0


def _negation_transition(reach: int, symbol: int) -> Transition:
    """Heavily downweight attacks in the window after a negation. A comma closes the window.

    A negated harm verb extends the negation scope to its object.
    """
    if symbol == NEGATION or (symbol == HARM and reach):
        return _CONTEXT_WINDOW, symbol, 1.0
    remaining = 0 if symbol == PAUSE else _decrement_window(reach, symbol)
    return remaining, symbol, _NEGATED if symbol == ATTACK and reach else 1.0


def _reported_speech_transition(voice: str, symbol: int) -> Transition:
    """Heavily downweight attacks in reported or quoted speech, unless attributed to the speaker.

    Reported speech ends with its clause. A quotation ends at the closing quote or the end of line.
    """
    if symbol == BREAK:
        return "own", END, 1.0
    if symbol == QUOTE:
        quote_state = "own quote" if voice == "own report" else "quote"
        return "own" if voice in ("quote", "own quote") else quote_state, symbol, 1.0
    if voice in ("own", "speaker") and symbol == REPORT:
        return "report" if voice == "own" else "own report", symbol, 1.0
    if voice in ("own", "speaker") or (
        symbol == END and voice in ("report", "own report")
    ):
        return "speaker" if symbol == SPEAKER else "own", symbol, 1.0
    return (
        voice,
        symbol,
        _REPORTED if symbol == ATTACK and voice in ("report", "quote") else 1.0,
    )


def _decrement_window(reach: int, symbol: int) -> int:
    return 0 if symbol in (END, BREAK) else max(reach - 1, 0)
