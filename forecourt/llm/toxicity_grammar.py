"""A grammar of abusive clauses, composed of five small transducers over word classes.

The insult and threat transducers select one word of a clause as its ``HEAD``. The target, negation and
reported-speech transducers then adjust its weight based on context. A clause's score is its maximum path weight,
in log-odds: "you are an idiot" scores high, while "you are not an idiot" and "she called him an idiot" score low.
"""

from collections.abc import Iterator
from functools import reduce

from forecourt.llm.transducers import Arc, Transducer

OTHER, TARGET, NEGATION, REPORT, QUOTE, INTENT, HARM, HEAD, FIRST_INSULT = range(9)

# An insult's symbol encodes its weight, quantized to one of these levels.
INSULT_WEIGHTS = tuple(step / 2 for step in range(-8, 7))

# English cue words by class. Words are split at apostrophes, so "isn't" ends in "t" and "I'll" in "ll".
CUE_WORDS = {
    TARGET: "you your yours yourself yourselves u ur he him she her they them",
    NEGATION: "not no never nobody neither nor hardly t cannot dont doesnt didnt isnt arent wasnt wont aint",
    REPORT: "said says wrote writes told called shouted yelled claimed alleged reported quoted posted according",
    INTENT: "will ll shall gonna going wanna want should must hope deserve deserves go",
    HARM: "kill murder shoot stab strangle hang lynch rape torture punch hurt die",
}

# Common English insults, keyed by the prior probability that a use is abusive (before fitting on labels).
INSULT_WORDS = {
    0.75: "idiot idiots moron morons imbecile cretin scumbag asshole bastard bitch dumbass dimwit halfwit",
    0.5: "stupid loser losers scum pathetic worthless disgusting dumb fool jerk",
    0.3: "trash garbage clown filth vermin ugly freak coward",
}

TARGET_WEIGHT = 2.5
THREAT_WEIGHT = -1.0
NEGATION_WEIGHT = -8.0
REPORT_WEIGHT = -6.0

# A cue only applies across fewer intervening words than this, so longer runs of other words are equivalent.
CUE_WINDOW = 4

_NON_INSULT_SYMBOLS = range(FIRST_INSULT)


def insult_symbol(weight: float) -> int:
    """Return the symbol for the quantization level nearest to ``weight``."""
    return FIRST_INSULT + min(
        range(len(INSULT_WEIGHTS)),
        key=lambda level: abs(INSULT_WEIGHTS[level] - weight),
    )


def _update_cue_window(left: int, symbol: int, cue: int) -> int:
    return CUE_WINDOW if symbol == cue else max(left - 1, 0)


def _insult_arcs(state: None, symbol: int) -> Iterator[Arc]:
    """Emit each insult either as the head, with its own weight, or as an ordinary word."""
    if symbol >= FIRST_INSULT:
        yield HEAD, INSULT_WEIGHTS[symbol - FIRST_INSULT], state
    yield (OTHER if symbol >= FIRST_INSULT else symbol), 0.0, state


def _threat_arcs(state: tuple[int, bool], symbol: int) -> Iterator[Arc]:
    """Allow a harm verb shortly after an intent word to be the head. Only paths with exactly one head are accepted."""
    intent_window, has_head = state
    if not has_head and (symbol == HEAD or symbol == HARM and intent_window):
        yield HEAD, (THREAT_WEIGHT if symbol == HARM else 0.0), (0, True)
    if symbol != HEAD:
        yield symbol, 0.0, (
            0 if has_head else _update_cue_window(intent_window, symbol, INTENT),
            has_head,
        )


def _target(state: tuple[int, bool], symbol: int) -> Iterator[Arc]:
    """Add ``TARGET_WEIGHT`` once if a person is mentioned shortly before or after the head."""
    left, has_head = state
    if symbol == HEAD:
        yield (
            (symbol, TARGET_WEIGHT, (0, True))
            if left
            else (symbol, 0.0, (CUE_WINDOW, True))
        )
    elif not has_head:
        yield symbol, 0.0, (_update_cue_window(left, symbol, TARGET), False)
    elif symbol == TARGET and left:
        yield symbol, TARGET_WEIGHT, (0, True)
    else:
        yield symbol, 0.0, (max(left - 1, 0), True)


def _negation_arcs(left: int, symbol: int) -> Iterator[Arc]:
    """Down-weight a head that closely follows a negation. A double negation cancels out."""
    if symbol == HEAD:
        yield symbol, (NEGATION_WEIGHT if left else 0.0), 0
    else:
        yield symbol, 0.0, (
            0
            if symbol == NEGATION and left
            else _update_cue_window(left, symbol, NEGATION)
        )


def _reported_speech_arcs(state: tuple[bool, bool], symbol: int) -> Iterator[Arc]:
    """Down-weight a head that is quoted or follows a reporting verb, since it is not the author's own statement."""
    is_reported, is_quoted = state
    weight = REPORT_WEIGHT if symbol == HEAD and (is_reported or is_quoted) else 0.0
    yield symbol, weight, (
        is_reported or symbol == REPORT,
        is_quoted != (symbol == QUOTE),
    )


def build_clause_grammar() -> Transducer:
    """Compose the five transducers into one."""
    cascade = [
        Transducer.from_rule(
            range(FIRST_INSULT + len(INSULT_WEIGHTS)), None, _insult_arcs
        ),
        Transducer.from_rule(
            _NON_INSULT_SYMBOLS, (0, False), _threat_arcs, lambda state: state[1]
        ),
        Transducer.from_rule(_NON_INSULT_SYMBOLS, (0, False), _target),
        Transducer.from_rule(_NON_INSULT_SYMBOLS, 0, _negation_arcs),
        Transducer.from_rule(
            _NON_INSULT_SYMBOLS, (False, False), _reported_speech_arcs
        ),
    ]
    return reduce(Transducer.compose, cascade)
