"""Cheap, noisy labeling functions (voters) that either flag a text as toxic or abstain."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shapescan.llm.terms import WordBatch


@dataclass(frozen=True)
class LexiconVoter:
    """Flags a text if at least ``min_words`` distinct words match and cover at least ``min_share`` of its words."""

    name: str
    terms: tuple[str, ...]
    min_words: int = 1
    min_share: float = 0.0


@dataclass(frozen=True)
class PatternVoter:
    """Flags a text that contains a match for the RE2 regular expression ``pattern``."""

    name: str
    pattern: str


Voter = LexiconVoter | PatternVoter

# Common abusive words, by category and language.
LEXICONS = {
    "insults": "clown cretin dimwit fool halfwit idiot idiots imbecile jerk loser losers moron morons",
    "belittling": "brainless dumb idiotic moronic pathetic stupid ugly worthless",
    "dehumanising": "disgusting filth garbage scum scumbag subhuman trash vermin vile",
    "profanity": "asshole bastard bitch bullshit dickhead fuck* shit shitty wanker",
    "german": "abschaum arschloch dummkopf mistkerl scheiße trottel vollidiot",
    "french": "abruti connard connasse crétin imbécile merde ordure salaud",
    "spanish": "asqueroso cabrón escoria estúpido gilipollas idiota imbécil mierda pendejo",
}
LISTED_TERMS = tuple(term for lexicon in LEXICONS.values() for term in lexicon.split())

_PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a (?:complete|total) (?:joke|waste|failure))\b",
    "threat": r"(?i)\b(?:i(?:'ll| will)|gonna|going to) (?:kill|hurt|beat|destroy) you\b",
    "wishing_harm": r"(?i)\b(?:kill yourself|hope you die|drop dead|go to hell|deserves? to die)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|screw you|i hate you|(?:nobody|no one) (?:likes|wants) you)\b",
    "masked_word": r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[1!]d[i1]ot|id[1!]ot|m0r[o0]n|stup[1!]d)",
    "shouting": r"\b[A-Z]{3,} [A-Z]{3,}!",
}


def default_labeling_functions(learned_terms: Sequence[str] = ()) -> tuple[Voter, ...]:
    """Return the built-in voters, voters for the learned words and stems, and stricter voters over all terms."""
    words = tuple(term for term in learned_terms if not term.endswith("*"))
    stems = tuple(term for term in learned_terms if term.endswith("*"))
    all_terms = (*LISTED_TERMS, *learned_terms)
    return (
        *(
            LexiconVoter(name, tuple(lexicon.split()))
            for name, lexicon in LEXICONS.items()
        ),
        *(PatternVoter(name, pattern) for name, pattern in _PATTERNS.items()),
        LexiconVoter("learned_words", words),
        LexiconVoter("learned_stems", stems),
        LexiconVoter("several_terms", all_terms, min_words=2, min_share=0.002),
        LexiconVoter("dense_terms", all_terms, min_share=0.01),
    )


def compute_vote_bitmasks(texts: pa.Array, voters: Sequence[Voter]) -> np.ndarray:
    """Return an integer bitmask per text, where bit ``i`` is the vote of voter ``i``."""
    words = WordBatch.of(texts)
    terms = sorted(
        {
            term
            for voter in voters
            if isinstance(voter, LexiconVoter)
            for term in voter.terms
        }
    )
    term_indices = words.lookup(terms)
    text_indices, word_indices, counts = words.counted((term_indices >= 0).any(axis=1))
    bitmasks = np.zeros(len(texts), np.int64)
    for bit, voter in enumerate(voters):
        if isinstance(voter, PatternVoter):
            votes = pc.match_substring_regex(texts, voter.pattern).to_numpy(
                zero_copy_only=False
            )
        else:
            voter_terms = set(voter.terms)
            matches = np.array([*(term in voter_terms for term in terms), False])[
                term_indices[word_indices]
            ].any(axis=1)
            n_distinct, n_total = (
                np.bincount(text_indices, weights, len(texts))
                for weights in (matches, matches * counts)
            )
            votes = (n_distinct >= voter.min_words) & (
                n_total >= voter.min_share * words.n_words
            )
        bitmasks |= votes.astype(np.int64) << bit
    return bitmasks
