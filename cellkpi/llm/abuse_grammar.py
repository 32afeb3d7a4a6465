"""A weighted grammar for abusive clauses, composed of five small finite-state transducers.

Tokens are first mapped to symbols. The insult and threat transducers rewrite matches to abusive
acts, negation and reported speech down-weight the acts in their scope, and the target transducer
weights the whole clause by whether an act targets someone. An untargeted insult has weight 1.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce

from cellkpi.llm.transducers import Arc, Transducer


class Symbol(IntEnum):
    """Token classes in the grammar. The two abusive acts are only emitted by transducers."""

    WORD = 0
    INSULT = 1
    VIOLENCE = 2
    INTENT = 3
    EMPHASIS = 4
    TARGET = 5
    NEGATION = 6
    REPORT = 7
    QUOTE = 8
    PAUSE = 9
    CLAUSE_END = 10
    LINE_END = 11
    INSULTING = 12
    THREATENING = 13


ABUSIVE_ACTS = (Symbol.INSULTING, Symbol.THREATENING)
CLAUSE_TERMINATORS = (Symbol.CLAUSE_END, Symbol.LINE_END)

# Lexicon for each symbol: English tokens, then the most common German, French and Spanish ones.
TOKENS_BY_SYMBOL = {
    Symbol.INSULT: """
        asshole assholes bastard bastards bitch clown clowns cretin disgusting dumb fool fools idiot
        idiotic idiots imbecile jerk loser losers moron moronic morons pathetic scum scumbag stupid
        trash vermin worthless abschaum arschloch dummkopf trottel abruti connard crétin imbécile
        estúpido gilipollas idiota imbécil
    """,
    Symbol.VIOLENCE: """
        beat burn choke destroy hurt kill murder punch shoot stab strangle torture töten umbringen
        frapper tuer golpear matar
    """,
    Symbol.INTENT: "going gonna i'll shall should want we'll will werde vais voy",
    Symbol.EMPHASIS: """
        absolute are complete fucking is really such total totally utter utterly bist êtes eres
    """,
    Symbol.TARGET: """
        he's her him she's them they're you you're your yourself yourselves dich dir euch toi tu
        vous tú usted
    """,
    Symbol.NEGATION: """
        ain't aren't didn't doesn't don't isn't never no nobody not wasn't weren't won't wouldn't
        kein keine nicht nie jamais pas nunca
    """,
    Symbol.REPORT: """
        according alleged called claimed claims quoted reported said says told wrote nannte sagte
        schrieb déclaré dit écrit dijo escribió llamó
    """,
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", but aber mais pero",
    Symbol.CLAUSE_END: ". ! ? ; … 。",
}

SYMBOL_BY_TOKEN = {
    token: symbol
    for symbol, tokens in TOKENS_BY_SYMBOL.items()
    for token in tokens.split()
}
SYMBOL_BY_TOKEN["\n"] = Symbol.LINE_END


@dataclass(frozen=True)
class Grammar:
    """Pattern weights and the maximum token distance between the parts of a pattern."""

    emphasis: float = 1.5
    threat: float = 0.1
    negated: float = 0.1
    reported: float = 0.2
    aimed_insult: float = 4.0
    aimed_threat: float = 60.0
    reach: int = 3

    def compile(self) -> Transducer:
        """Compose the five transducers into one."""
        transducers = [
            Transducer.of(self._insult, 0, Symbol),
            Transducer.of(self._threat, 1, Symbol),
            Transducer.of(self._negation, 0, Symbol),
            Transducer.of(self._reported_speech, (False, False), Symbol),
            Transducer.of(self._target, (0, 0, 1.0, 1.0), Symbol),
        ]
        return reduce(Transducer.compose, transducers)

    def _countdown(self, remaining: int, symbol: Symbol, *triggers: Symbol) -> int:
        """Return the number of tokens left in a trigger's scope, which ends with the clause."""
        if symbol in triggers:
            return self.reach
        return 0 if symbol in CLAUSE_TERMINATORS else max(remaining - 1, 0)

    def _insult(self, emphasis_scope: int, symbol: Symbol) -> Arc:
        """Match an insult, weighting it higher after an emphasis word such as "are" or "utter"."""
        next_state = self._countdown(emphasis_scope, symbol, Symbol.EMPHASIS)
        if symbol == Symbol.INSULT:
            return (
                next_state,
                Symbol.INSULTING,
                self.emphasis if emphasis_scope else 1.0,
            )
        return next_state, symbol, 1.0

    def _threat(self, intent_scope: int, symbol: Symbol) -> Arc:
        """Match a violent verb that follows an intent word or starts a clause as an imperative."""
        next_state = (
            1
            if symbol in CLAUSE_TERMINATORS
            else self._countdown(intent_scope, symbol, Symbol.INTENT)
        )
        if symbol == Symbol.VIOLENCE and intent_scope:
            return next_state, Symbol.THREATENING, self.threat
        return next_state, symbol, 1.0

    def _negation(self, negation_scope: int, symbol: Symbol) -> Arc:
        """Down-weight acts that closely follow a negation. A comma or "but" ends the scope."""
        next_state = (
            0
            if symbol == Symbol.PAUSE
            else self._countdown(negation_scope, symbol, Symbol.NEGATION)
        )
        return (
            next_state,
            symbol,
            self.negated if negation_scope and symbol in ABUSIVE_ACTS else 1.0,
        )

    def _reported_speech(self, state: tuple[bool, bool], symbol: Symbol) -> Arc:
        """Down-weight acts after a reporting verb (same clause) or inside quotes (same line)."""
        is_reported, in_quotes = state
        weight = (
            self.reported
            if (is_reported or in_quotes) and symbol in ABUSIVE_ACTS
            else 1.0
        )
        is_reported = symbol == Symbol.REPORT or (
            is_reported and symbol not in CLAUSE_TERMINATORS
        )
        in_quotes = in_quotes != (symbol == Symbol.QUOTE) and symbol != Symbol.LINE_END
        return (is_reported, in_quotes), symbol, weight

    def _target(self, state: tuple[int, int, float, float], symbol: Symbol) -> Arc:
        """At the end of a clause, emit the weight of its most severe act near a target."""
        target_scope, act_scope, targeted_weight, clause_weight = state
        if symbol in CLAUSE_TERMINATORS:
            return (0, 0, 1.0, 1.0), Symbol.CLAUSE_END, clause_weight
        if symbol in ABUSIVE_ACTS:
            targeted_weight = (
                self.aimed_insult if symbol == Symbol.INSULTING else self.aimed_threat
            )
        if (target_scope and symbol in ABUSIVE_ACTS) or (
            act_scope and symbol == Symbol.TARGET
        ):
            clause_weight = max(clause_weight, targeted_weight)
        if symbol != Symbol.EMPHASIS:
            target_scope = self._countdown(target_scope, symbol, Symbol.TARGET)
        act_scope = self._countdown(act_scope, symbol, *ABUSIVE_ACTS)
        return (
            (
                target_scope,
                act_scope,
                targeted_weight if act_scope else 1.0,
                clause_weight,
            ),
            symbol,
            1.0,
        )


def score_clauses(
    transducer: Transducer, tokens: Iterable[tuple[int, float]]
) -> Iterator[float]:
    """Yield the score of each matched clause from ``(symbol, word_weight)`` pairs.

    A score is the sum of act weights times the terminator's weight, so ``tokens`` must end a clause.
    """
    arcs = transducer.arcs
    min_act_symbol = int(min(ABUSIVE_ACTS))
    clause_end = int(Symbol.CLAUSE_END)
    state, score = 0, 0.0
    for symbol, word_weight in tokens:
        state, output_symbol, weight = arcs[state][symbol]
        if output_symbol >= min_act_symbol:
            score += word_weight * weight
        elif score and output_symbol == clause_end:
            yield score * weight
            score = 0.0
