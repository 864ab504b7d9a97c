"""A weighted finite-state grammar for detecting abusive clauses, composed of five transducers.

Each transducer reads and emits one symbol per token, and may match named patterns whose weights are
summed along the path. Reported speech and negation run first and mask the insults and threats in
their scope. As a result, "you are an idiot" and "I will hurt you" score high, while "you are not an
idiot", "she said you are an idiot", "our team beat them" and "kill the process" score low or zero.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

SYMBOLS = WORD, INSULT, THREAT, INTENT, TARGET, NEGATOR, REPORTER, QUOTE, END = range(9)

# Prior weight of each pattern in log odds, before training on any labels.
PATTERN_WEIGHTS = {
    "insult": 2.0,
    "threat": 5.0,
    "target": 2.5,
    "negated": 0.3,
    "reported": 0.5,
}

# Tokens for each symbol, with one or two lines each for English, German, French and Spanish.
_TOKENS_BY_SYMBOL = {
    INSULT: """
        asshole bastard bitch clown cretin disgusting dumb dumbass fool idiot idiots imbecile jerk
        loser losers moron morons pathetic scum scumbag stupid trash ugly vermin worthless
        abschaum arschloch dummkopf trottel vollidiot widerlich
        abruti connard crétin imbécile ordure salaud
        cabrón estúpido gilipollas idiota imbécil pendejo
        """,
    THREAT: """
        beat choke destroy hurt kill murder punch shoot stab strangle
        töte töten umbringen verprügle
        frapper tabasser tuer
        golpear matar mataré
        """,
    INTENT: """
        will 'll ’ll shall would should must gonna going wanna want let go please
        ich werde werden
        je vais allons
        voy vamos
        """,
    TARGET: """
        you your yours yourself yourselves he him she her they them
        dich dir euch
        toi tu vous
        eres tú usted ustedes vosotros
        """,
    NEGATOR: """
        not no never nobody neither nor hardly cannot 't ’t
        nicht kein keine niemals
        pas jamais
        nunca jamás
        """,
    REPORTER: """
        said says wrote writes claimed claims called reported alleged quoted testified
        sagte schrieb nannte behauptete
        disait écrit déclaré
        dijo escribió llamó
        """,
    QUOTE: '" “ ” „ « »',
    END: ". ! ? ; but however aber mais pero",
}
LEXICON = {
    token: symbol
    for symbol, tokens in _TOKENS_BY_SYMBOL.items()
    for token in tokens.split()
}
LEXICON["\n"] = END

# Maximum token distance for negation scope, from intent to verb, and from verb to target.
_CONTEXT_WINDOW = 3
# A clause-initial verb is treated as an imperative, so it needs no intent word.
_CLAUSE_START = (1, 0)


class Arc(NamedTuple):
    """A transition with its next state, output symbol and matched patterns."""

    state: Hashable
    output: int
    patterns: tuple[str, ...] = ()


class Transducer:
    """A deterministic transducer, stored as a transition table of states reachable from ``start``."""

    def __init__(self, start: Hashable, transition: Callable[[Hashable, int], Arc]):
        states, self.arcs = [start], []
        for state in states:
            arcs = [transition(state, symbol) for symbol in SYMBOLS]
            states += dict.fromkeys(
                arc.state for arc in arcs if arc.state not in states
            )
            self.arcs.append(
                [arc._replace(state=states.index(arc.state)) for arc in arcs]
            )

    def then(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(states: tuple[int, int], symbol: int) -> Arc:
            first = self.arcs[states[0]][symbol]
            second = other.arcs[states[1]][first.output]
            return Arc(
                (first.state, second.state),
                second.output,
                first.patterns + second.patterns,
            )

        return Transducer((0, 0), transition)

    def run(self, symbols: Iterable[int]) -> Iterator[tuple[int, str]]:
        """Yield the position and name of every pattern matched in ``symbols``."""
        state = 0
        for position, symbol in enumerate(symbols):
            state, _, patterns = self.arcs[state][symbol]
            for pattern in patterns:
                yield position, pattern


def build_grammar() -> Transducer:
    """Compose the five transducers. Outside quotes, a clause boundary resets the state."""
    transducers = [
        Transducer("own", _reported_speech_transition),
        Transducer(0, _negation_transition),
        Transducer(_CLAUSE_START, _threat_transition),
        Transducer(0, _insult_transition),
        Transducer(None, _target_transition),
    ]
    return reduce(Transducer.then, transducers)


def _reported_speech_transition(voice: str, symbol: int) -> Arc:
    """Mask abuse inside quotation marks or after a reporting verb as reported speech.

    A quotation can span multiple clauses, so quotation marks must be balanced.
    """
    if symbol in (INSULT, THREAT) and voice != "own":
        return Arc(voice, WORD, ("reported",))
    if symbol == QUOTE:
        return Arc("own" if voice == "quoted" else "quoted", WORD)
    if symbol == REPORTER and voice == "own":
        return Arc("indirect", WORD)
    return Arc("own" if (symbol, voice) == (END, "indirect") else voice, symbol)


def _negation_transition(reach: int, symbol: int) -> Arc:
    """Mask abuse within a negator's scope, unless a second negator cancels the first."""
    if symbol == NEGATOR:
        return Arc(0 if reach else _CONTEXT_WINDOW, WORD)
    if symbol in (INSULT, THREAT) and reach:
        return Arc(reach, WORD, ("negated",))
    return Arc(0 if symbol == END else max(reach - 1, 0), symbol)


def _threat_transition(reaches: tuple[int, int], symbol: int) -> Arc:
    """Match a threat when a violent verb is closely followed by a reference to a person.

    The verb must be an imperative or follow an intent word.
    """
    intent_scope, verb_scope = reaches
    if symbol == END:
        return Arc(_CLAUSE_START, END)
    if symbol == THREAT and intent_scope:
        return Arc((0, _CONTEXT_WINDOW), WORD)
    if symbol == TARGET and verb_scope:
        return Arc((0, 0), TARGET, ("threat",))
    return Arc(
        (
            _CONTEXT_WINDOW if symbol == INTENT else max(intent_scope - 1, 0),
            max(verb_scope - 1, 0),
        ),
        symbol,
    )


def _insult_transition(state: int, symbol: int) -> Arc:
    """Match every insult that was not masked as reported or negated."""
    return Arc(state, symbol, ("insult",) if symbol == INSULT else ())


def _target_transition(seen: int | str | None, symbol: int) -> Arc:
    """Match once per clause containing an insult and a reference to a person, in either order."""
    if symbol == END:
        return Arc(None, END)
    if {seen, symbol} == {INSULT, TARGET}:
        return Arc("both", symbol, ("target",))
    return Arc(symbol if seen is None and symbol in (INSULT, TARGET) else seen, symbol)
