"""Cheap, noisy labeling functions for toxicity, based on lexicons and regexes."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.terms import Vocabulary

# Abusive English terms, by category.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons imbecile cretin stupid dumbass dimwit",
    "contempt": "pathetic worthless disgusting despicable revolting repulsive",
    "name_calling": "loser losers clown clowns jerk creep freak coward bastard asshole",
    "dehumanizing": "scum scumbag trash filth vermin parasite subhuman",
    "profanity": "fuck fucking fucked shit bullshit bitch crap piss",
}

# Abusive language patterns, in RE2 syntax. The last three are weak or negative signals.
PATTERNS = {
    "direct_attack": r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:idiot|moron|loser|liar)",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will|'m going to) (?:kill|hurt|beat|destroy) you\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|drop dead|kill yourself|nobody likes you)\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]{1,3}k|sh[*#!1]t|b[*#!1]tch|[1!]d[1!i][0o]t)",
    "shouting": r"(?:\b[A-Z]{3,}[^A-Za-z]+){5}",
    "exclamations": r"[!?]{3}",
    "courtesy": r"(?i)\b(?:thank you|thanks for|kind regards|i appreciate)\b",
}


@dataclass(frozen=True)
class LabelingFunctions:
    """Named labeling functions, each of which fires on a text or abstains.

    Attributes:
        lexicons: Sets of terms, each with the minimum number of distinct matches needed to fire.
        patterns: Regular expressions in RE2 syntax, which run in linear time.
        faint: Names of the functions that do not indicate toxicity on their own. The label model
            is initialized without them and learns how informative they are during fitting.
    """

    lexicons: Mapping[str, tuple[frozenset[str], int]]
    patterns: Mapping[str, str]
    faint: frozenset[str] = frozenset()

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    @cached_property
    def _listed(self) -> Vocabulary:
        return Vocabulary(
            {term for terms, _ in self.lexicons.values() for term in terms}
        )

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return the text-by-function label matrix: 1 if a function fires, 0 if it abstains."""
        votes = np.zeros((len(texts), len(self.names)), np.int64)
        for row, matched_terms in enumerate(self._listed.sets_in(texts)):
            lexicon_votes = [
                len(terms & matched_terms) >= min_matches
                for terms, min_matches in self.lexicons.values()
            ]
            votes[row, : len(lexicon_votes)] = lexicon_votes
        for column, pattern in enumerate(self.patterns.values(), len(self.lexicons)):
            votes[:, column] = pc.match_substring_regex(texts, pattern)
        return votes


ENGLISH_LABELING_FUNCTIONS = LabelingFunctions(
    {name: (frozenset(terms.split()), 1) for name, terms in LEXICONS.items()},
    PATTERNS,
    frozenset({"shouting", "exclamations", "courtesy"}),
)
