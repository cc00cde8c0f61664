"""A grammar for abusive clauses, composed of five weighted transducers.

Tokens are first mapped to :class:`Symbol` classes. The negation and reported speech transducers
then rewrite abusive symbols in their scope, and the insult, threat and target transducers assign
weights to the result. A plain insult has weight 1.
"""

from enum import IntEnum
from functools import reduce

from celltide.llm.transducers import Arc, ArcTable, Transducer


class Symbol(IntEnum):
    WORD = 0
    INSULT = 1
    # Counts as an insult only when directed at someone.
    RUDE = 2
    VIOLENCE = 3
    BOOSTER = 4
    INTENT = 5
    TARGET = 6
    NEGATION = 7
    REPORT = 8
    QUOTE = 9
    COMMA = 10
    CLAUSE_END = 11
    LINE_END = 12
    # Intermediate symbols passed between transducers.
    DENIED = 13
    CITED = 14
    ABUSE = 15


# Tokens for each class. Closed classes list English, German, French and Spanish tokens, in that
# order. Built-in insults are English only; additional ones are learned from labels.
CLASS_TOKENS = {
    Symbol.INSULT: """asshole bastard bitch cretin dimwit dumbass halfwit idiot idiots imbecile
        jackass moron morons scumbag""",
    Symbol.RUDE: """coward creep disgusting dumb filth fool freak garbage jerk liar loser pathetic
        pig rat scum stupid trash ugly useless vermin worthless""",
    Symbol.VIOLENCE: """beat burn destroy hurt kill murder punch shoot stab strangle
        erschießen töte töten umbringen frapper tue tuer golpear matar mataré""",
    Symbol.BOOSTER: """absolute complete damn fucking total utter
        absoluter verdammter espèce sale maldita maldito""",
    Symbol.INTENT: "going gonna i'll shall we'll will werde werden allons vais vamos voy",
    Symbol.TARGET: """u you you're your yourself
        dich dir du euch te toi tu vous eres tú usted ustedes""",
    Symbol.NEGATION: """ain't aren't don't isn't never no not wasn't won't wouldn't
        kein keine nicht nie niemals jamais pas jamás nunca""",
    Symbol.REPORT: """called calls claimed quoted said says shouted wrote
        nannte sagte schrieb dit écrit traité dijo escribió llamó""",
    Symbol.QUOTE: '" « » “ ” „',
    Symbol.COMMA: ",",
    Symbol.CLAUSE_END: ". ! ? ; but aber sondern mais pero",
}
NEGATION_SCOPE = 3
MAX_THREAT_DISTANCE = 2
MAX_TARGET_DISTANCE = 4

_ABUSIVE_SYMBOLS = (Symbol.INSULT, Symbol.RUDE, Symbol.VIOLENCE)
_BOUNDARY_SYMBOLS = (Symbol.CLAUSE_END, Symbol.LINE_END)


def built_in_classes() -> dict[str, Symbol]:
    classes = {
        token: symbol
        for symbol, tokens in CLASS_TOKENS.items()
        for token in tokens.split()
    }
    return {**classes, "\n": Symbol.LINE_END}


def compile_grammar() -> ArcTable:
    """Compose the five transducers into one table. Each line end resets it to the start state."""
    cascade = (
        Transducer(0, _negation_transition),
        Transducer((False, False), _reported_speech_transition),
        Transducer(False, _insult_transition),
        Transducer((False, 0), _threat_transition),
        Transducer((None, 0), _target_transition),
    )
    return reduce(Transducer.compose, cascade).tabulate(range(Symbol.LINE_END + 1))


def _negation_transition(scope: int, symbol: int) -> Arc:
    """Mark abusive words shortly after a negation as denied, as in "not an idiot".

    A comma or a clause boundary ends the negation scope early.
    """
    if symbol == Symbol.NEGATION:
        return NEGATION_SCOPE, symbol, 0
    if symbol == Symbol.COMMA or symbol in _BOUNDARY_SYMBOLS or not scope:
        return 0, symbol, 0
    return scope - 1, Symbol.DENIED if symbol in _ABUSIVE_SYMBOLS else symbol, 0


def _reported_speech_transition(state: tuple[bool, bool], symbol: int) -> Arc:
    """Mark abusive words in reported speech or quotations as cited.

    A reporting verb applies to the rest of its clause. An unclosed quote ends with its line.
    """
    in_report, in_quote = state
    if symbol == Symbol.LINE_END:
        return (False, False), symbol, 0
    in_report = symbol == Symbol.REPORT or (in_report and symbol != Symbol.CLAUSE_END)
    in_quote = in_quote != (symbol == Symbol.QUOTE)
    is_cited = symbol in _ABUSIVE_SYMBOLS and (in_report or in_quote)
    return (in_report, in_quote), Symbol.CITED if is_cited else symbol, 0


def _insult_transition(boosted: bool, symbol: int) -> Arc:
    """Score insults, with a higher weight after a booster and a low one if denied or cited."""
    if symbol in (Symbol.INSULT, Symbol.RUDE):
        weight = 1 if symbol == Symbol.INSULT else 0.25
        return False, Symbol.ABUSE, 1.5 * weight if boosted else weight
    return (
        symbol == Symbol.BOOSTER,
        symbol,
        {Symbol.DENIED: 0.05, Symbol.CITED: 0.2}.get(symbol, 0),
    )


def _threat_transition(state: tuple[bool, int], symbol: int) -> Arc:
    """Score a violent verb followed by a target, higher with stated intent ("will hurt you")."""
    has_intent, scope = state
    if symbol in _BOUNDARY_SYMBOLS:
        return (False, 0), symbol, 0
    if symbol == Symbol.VIOLENCE:
        return (
            (has_intent, MAX_THREAT_DISTANCE),
            Symbol.ABUSE if has_intent else symbol,
            0,
        )
    if symbol == Symbol.TARGET and scope:
        return (has_intent, 0), symbol, 1.5 if has_intent else 1
    return (has_intent or symbol == Symbol.INTENT, max(scope - 1, 0)), symbol, 0


def _target_transition(state: tuple[int | None, int], symbol: int) -> Arc:
    """Score abuse near a target in the same clause, in either order ("you are a fool")."""
    pending, scope = state
    if symbol in (Symbol.TARGET, Symbol.ABUSE):
        is_targeted = pending not in (None, symbol)
        return (
            ((None, 0), symbol, 0.75)
            if is_targeted
            else ((symbol, MAX_TARGET_DISTANCE), symbol, 0)
        )
    return (
        (
            (pending, scope - 1)
            if scope > 1 and symbol not in _BOUNDARY_SYMBOLS
            else (None, 0)
        ),
        symbol,
        0,
    )
