"""Toxicity from a lexicon that also finds misspelled terms, and from the words around them.

The lexicon is learned from labelled documents and kept as a trie. Levenshtein
automata of its terms are run over the trie together, as one automaton whose
states are made when a word first needs them, so a word is looked up once per
task and not once per term. Each find is weighed by its context: quoted or
reported words count less than words aimed at someone or heaped up.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from adlens.llm.batches import map_column
from adlens.llm.labels import training_texts

WORD = re.compile(r"[^\W_]+")
#: A term needs this many different uses in toxic documents, and at most this share of them in clean ones.
MIN_USES, MAX_CLEAN = 8, 0.02
#: Shortest stem, and shortest term that a word may differ from by one letter.
MIN_STEM, MIN_MISSPELLED = 4, 5
#: Words on each side of a find that form its context.
WINDOW = 8
#: What a find counts, by what it is and by what its context says.
EXACT, MISSPELLED, QUOTED, AIMED = 1.0, 0.8, 0.3, 1.5
QUOTES = ('""', "“”", "„“", "«»", "‘’", "''")
REPORTING = frozenset("called calls said says word words term quote quoted slur insult wrote reported".split())
AIMING = frozenset("you your youre are u ur tu vous es eres usted du ihr bist seid".split())
REMEMBERED = 250_000
#: Training texts whose words are held at once.
PART = 256


def learn_terms(texts: list[str], labels: np.ndarray) -> dict[str, bool]:
    """Stems that mark toxic documents, each with whether it is a whole word too.

    A stem stands for every word that begins with it. Of stems with nearly the
    same uses the longest is taken, so a lone word is its own stem. Uses are told
    apart by the word before, so copies of one document don't make a term.
    """
    found = (WORD.findall(t.lower()) for t, y in zip(texts, labels) if y)
    stems = lambda word: [word[:n] for n in range(MIN_STEM, len(word) + 1)]
    uses = {(w, before) for words in found for before, w in zip(["", *words], words)}
    toxic = Counter(stem for stem, _ in {(stem, before) for w, before in uses for stem in stems(w)})
    toxic = Counter({s: n for s, n in toxic.items() if n >= MIN_USES})
    clean: Counter[str] = Counter()
    for word, n in Counter(w for t, y in zip(texts, labels) if not y for w in set(WORD.findall(t.lower()))).items():
        clean.update({stem: n for stem in stems(word) if stem in toxic})
    longer = Counter()
    for stem, n in toxic.items():
        longer[stem[:-1]] = max(longer[stem[:-1]], n)
    whole = {w for w, _ in uses}
    terms: dict[str, bool] = {}
    for stem in sorted(toxic, key=len):
        pure = clean[stem] <= MAX_CLEAN * toxic[stem] and longer[stem] < (1 - MAX_CLEAN) * toxic[stem]
        if pure and not any(stem[:n] in terms for n in range(MIN_STEM, len(stem))):
            terms[stem] = stem in whole
    return terms


class TermAutomaton:
    """Tells whether a word begins with a term (2), is a misspelled term (1) or neither (0).

    A state is a set of pairs: a trie node, and the edits spent to reach it.
    """

    def __init__(self, terms: dict[str, bool]):
        self.children: list[dict[str, int]] = [{}]
        self.term, self.whole = {}, set()
        for term, is_word in terms.items():
            node = 0
            for letter in term:
                node = self.children[node].setdefault(letter, len(self.children))
                if node == len(self.children):
                    self.children.append({})
            self.term[node] = term
            if is_word and len(term) >= MIN_MISSPELLED:
                self.whole.add(node)
        self.letters = np.array(sorted({ord(c) for t in terms for c in t}), np.uint32)
        self.longest = max(map(len, terms), default=0) + 2
        self.states: dict[frozenset | None, int] = {}
        self.sets: list[frozenset | None] = []
        self.table = np.zeros((0, len(self.letters) + 1), np.int32)
        self.accepts = np.zeros(0, np.int8)
        self.state(None)  # 0: a term has been read
        self.state(self.close({(0, 0)}))  # 1: nothing has been read

    def close(self, pairs: set[tuple[int, int]]) -> frozenset:
        """Add the nodes reached by leaving out a letter of the term."""
        return frozenset(pairs | {(c, 1) for n, edits in pairs if not edits for c in self.children[n].values()})

    def state(self, pairs: frozenset | None) -> int:
        if pairs not in self.states:
            self.states[pairs] = len(self.sets)
            self.sets.append(pairs)
            self.table = np.vstack([self.table, np.full((1, self.table.shape[1]), 0 if pairs is None else -1, np.int32)])
            self.accepts = np.append(self.accepts, 2 if pairs is None else int(any(n in self.whole for n, _ in pairs)))
        return self.states[pairs]

    def step(self, state: int, letter: str) -> int:
        pairs = set()
        for node, edits in self.sets[state]:
            if letter in self.children[node]:
                pairs.add((self.children[node][letter], edits))
            if not edits:
                pairs |= {(node, 1)} | {(child, 1) for child in self.children[node].values()}
        return self.state(None if any(n in self.term and not e for n, e in pairs) else self.close(pairs))

    def match(self, words: list[str]) -> np.ndarray:
        """The answer for each word, all words read letter by letter together."""
        state = np.ones(len(words), np.int32)
        if not len(self.letters) or not words:
            return np.zeros(len(words), np.int8)
        codes = np.array(words, f"U{self.longest}").view(np.uint32).reshape(len(words), -1)
        place = np.minimum(np.searchsorted(self.letters, codes), len(self.letters) - 1)
        kind = np.where(self.letters[place] == codes, place, len(self.letters))
        for column in range(codes.shape[1]):
            on = np.flatnonzero(codes[:, column])
            after = self.table[state[on], kind[on, column]]
            for s, k in {*zip(state[on[after < 0]].tolist(), kind[on[after < 0], column].tolist())}:
                target = self.step(s, chr(self.letters[k]) if k < len(self.letters) else "\0")
                self.table[s, k] = target
            state[on] = self.table[state[on], kind[on, column]]
        return self.accepts[state]


class ToxicityModel:
    """Lexicon, the words that only look like misspelled terms, and weights of the document's features."""

    def __init__(self, texts: list[str], labels: np.ndarray):
        self.automaton = TermAutomaton(learn_terms(texts, labels))
        self.known: dict[str, int] = {}
        harmless = {w for t, y in zip(texts, labels) if not y for w in WORD.findall(t.lower())}
        listed = sorted(harmless)
        self.harmless = {w for w, found in zip(listed, self.automaton.match(listed).tolist()) if found == 1}
        parts = [self.features(texts[i : i + PART]) for i in range(0, len(texts), PART)]
        self.weights = fit_logistic(np.vstack([np.zeros((0, 3)), *parts]), labels)

    def look_up(self, words: set[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.known = {}
        if new := list(words - self.known.keys()):
            self.known.update(zip(new, self.automaton.match(new).tolist()))
            self.known.update(dict.fromkeys(self.harmless & set(new), 0))

    def strengths(self, text: str) -> list[float]:
        """What each find in a lower-cased text counts."""
        spans = [(m[0], m.start(), m.end()) for m in WORD.finditer(text)]
        finds = [i for i, (word, _, _) in enumerate(spans) if self.known[word]]
        out = []
        for i in finds:
            low, high = max(0, i - WINDOW), min(len(spans), i + WINDOW + 1)
            before, after = text[spans[low][1] : spans[i][1]], text[spans[i][2] : spans[high - 1][2] + 1]
            near = {w for w, _, _ in spans[low:i] + spans[i + 1 : high]}
            quoted = any(
                before.count(a) % 2 == 1 and b in after if a == b else before.rfind(a) > before.rfind(b) and b in after
                for a, b in QUOTES
            )
            value = EXACT if self.known[spans[i][0]] == 2 else MISSPELLED
            if quoted or not REPORTING.isdisjoint(near):
                value *= QUOTED
            elif not AIMING.isdisjoint(near) or any(self.known[w] for w in near):
                value *= AIMED
            out.append(value)
        return out

    def features(self, texts: list[str | None]) -> np.ndarray:
        """For each text: its strongest find, the sum of all, and the sum per hundred words (logarithms)."""
        lowered = [(t or "").lower() for t in texts]
        words = [WORD.findall(t) for t in lowered]
        self.look_up(set().union(*words))
        out = np.zeros((len(texts), 3))
        for i, found in enumerate(words):
            if any(map(self.known.__getitem__, found)):
                strengths = self.strengths(lowered[i])
                total = sum(strengths)
                out[i] = max(strengths), np.log1p(total), np.log1p(100 * total / len(found))
        return out

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.features(texts) @ self.weights[1:] + self.weights[0])))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Offset and weights of a logistic regression, by Newton steps with a small ridge."""
    x = np.column_stack([np.ones(len(x)), x])
    w, keep = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + keep, x.T @ (p - y) + keep @ w)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability of toxic content in place of the text.

    Lexicon and weights are learned from a bounded sample of ``labels.toxic``;
    nothing but the text is read for a score. NULL and empty texts have no finds
    and get the score of a harmless text.
    """
    texts, toxic = training_texts(docs, labels, "toxic")
    model = ToxicityModel(texts, toxic)
    model.known = {}
    return map_column(docs, text_col, {score_col: DoubleType()}, lambda: lambda texts: (model.score(texts),))
