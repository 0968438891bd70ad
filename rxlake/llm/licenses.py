"""Find licence texts in documents with a suffix automaton over the words of known licences.

The automaton gives, at every word of a document, the longest run of words ending there that stands
in any template. Long runs are chained into spans, each with the share of a template that it covers.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from rxlake.llm.common import Scorer, map_texts
from rxlake.llm.decontamination import folded, normalised_words
from rxlake.llm.license_texts import PHRASES, TEMPLATES

# Words of the shortest run that takes part in a span, and words between two runs of one span.
LEAST_RUN = 4
MOST_GAP = 20
# Share of a template's words that a span must cover to be reported.
LEAST_COVERED = 0.6
# Bytes of a text that are split into words at once.
PIECE_BYTES = 1 << 20

RESULTS = (
    "n_words long, phrases array<struct<first:long,last:long,label:string>>, "
    "spans array<struct<first:long,last:long,label:string,covered:double>>, score double"
)


@dataclass
class Automaton:
    """All runs of words of several templates.

    A state stands for runs that occur at the same places: `sizes` has the longest of them, and
    `links` leads to the state of the longest shorter suffix.
    """

    steps: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    sizes: list[int] = field(default_factory=lambda: [0])

    def _state(self, size: int, steps: dict[bytes, int], link: int) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.sizes.append(size)
        return len(self.steps) - 1

    def _suffix(self, at: int, word: bytes) -> int:
        """The state after `word` from `at` that holds no longer run than one word more."""
        there = self.steps[at][word]
        if self.sizes[there] == self.sizes[at] + 1:
            return there
        split = self._state(self.sizes[at] + 1, dict(self.steps[there]), self.links[there])
        self.links[there] = split
        while at >= 0 and self.steps[at].get(word) == there:
            self.steps[at][word] = split
            at = self.links[at]
        return split

    def add(self, words: Sequence[bytes]) -> None:
        """Add a template, beginning again at the empty run."""
        last = 0
        for word in words:
            if word in self.steps[last]:
                last = self._suffix(last, word)
                continue
            new, at = self._state(self.sizes[last] + 1, {}, 0), last
            while at >= 0 and word not in self.steps[at]:
                self.steps[at][word] = new
                at = self.links[at]
            if at >= 0:
                self.links[new] = self._suffix(at, word)
            last = new

    def reach(self, words: Sequence[bytes]) -> Iterator[int]:
        """The state after each word of a run that some template holds."""
        at = 0
        for word in words:
            at = self.steps[at][word]
            yield at

    def suffixes(self, state: int) -> Iterator[int]:
        """The state and those of its shorter suffixes."""
        while state > 0:
            yield state
            state = self.links[state]


class Scanner:
    """Matches documents against templates and phrases."""

    def __init__(self, templates: Sequence[tuple[str, str]], phrases: Mapping[str, str]):
        self.automaton = Automaton()
        self.templates = [(label, normalised_words(text)) for label, text in templates]
        named = [(normalised_words(phrase), label) for phrase, label in phrases.items()]
        for words in [*[w for _, w in self.templates], *[w for w, _ in named]]:
            self.automaton.add(words)
        # The last words of each state's runs by template, and the phrases that end a state's runs.
        self.places: list[dict[int, list[int]]] = [{} for _ in self.automaton.steps]
        for number, (_, words) in enumerate(self.templates):
            for end, state in enumerate(self.automaton.reach(words)):
                for at in self.automaton.suffixes(state):
                    self.places[at].setdefault(number, []).append(end)
        ends = {list(self.automaton.reach(words))[-1]: (len(words), label) for words, label in named}
        self.phrases = {}
        for state in range(1, len(self.places)):
            found = [ends[at] for at in self.automaton.suffixes(state) if at in ends]
            if found:
                self.phrases[state] = found

    def read(self, text: str) -> tuple[int, list[tuple], list[tuple[int, int, int]]]:
        """Number of words, phrases (first, last, label), and the longest runs (last, words, state).

        A run is listed where the next word does not make it longer. The text is split piece by
        piece, so that only a part of its words is held.
        """
        steps, links, sizes = self.automaton.steps, self.automaton.links, self.automaton.sizes
        phrases, named, runs = self.phrases, [], []
        line, start, n = folded(text), 0, 0
        state = size = 0
        while start < len(line):
            end = line.find(b" ", start + PIECE_BYTES)
            end = end if end >= 0 else len(line)
            words = line[start:end].split()
            for at, word in enumerate(words, n):
                there = steps[state].get(word)
                if there is None:
                    if size >= LEAST_RUN:
                        runs.append((at - 1, size, state))
                    while there is None and state:
                        state = links[state]
                        size = sizes[state]
                        there = steps[state].get(word)
                    if there is None:
                        continue
                state = there
                size += 1
                if state in phrases:
                    named += [(at - k + 1, at, label) for k, label in phrases[state] if k <= size]
            n += len(words)
            start = end
        if size >= LEAST_RUN:
            runs.append((n - 1, size, state))
        return n, named, runs

    def chain(self, runs: list[tuple[int, int, int]]) -> list[tuple[int, int, str, float]]:
        """Spans (first, last, label, covered share) of runs that follow each other in a template.

        A span ends with its template, before a gap of over MOST_GAP words, and where a run that is
        longer than all it covers goes back in the template.
        """
        going: dict[int, list[int]] = {}
        spans = []

        def close(number: int) -> None:
            first, last, _, covered = going.pop(number)
            label, words = self.templates[number]
            spans.append((first, last, label, covered / len(words)))

        for last, size, state in runs:
            first = last - size + 1
            for number, ends in self.places[state].items():
                if number in going:
                    _, before, upto, covered = span = going[number]
                    onward = next((e for e in ends if e > upto), None)
                    if first - before > MOST_GAP or (onward is None and size >= covered):
                        close(number)
                    elif onward is None:
                        continue
                    else:
                        # Words that the last run covers already don't count again.
                        fresh = min(onward - upto, size, last - before)
                        span[1:] = last, onward, covered + fresh
                if number not in going:
                    going[number] = [first, last, ends[0], size]
                if going[number][2] == len(self.templates[number][1]) - 1:
                    close(number)
        for number in list(going):
            close(number)
        return sorted(spans)

    def judge(self, text: str) -> tuple[int, list[dict], list[dict], float]:
        """Number of words, phrases, reported spans, and the largest share covered of any template."""
        n, named, runs = self.read(text)
        spans = self.chain(runs)
        score = 1.0 if named else max((s[3] for s in spans), default=0.0)
        names = "first", "last", "label", "covered"
        kept = [dict(zip(names, s, strict=True)) for s in spans if s[3] >= LEAST_COVERED]
        return n, [dict(zip(names, p, strict=False)) for p in named], kept, score


def _scorer(templates: Sequence[tuple[str, str]], phrases: Mapping[str, str]) -> Scorer:
    scanner = Scanner(templates, phrases)
    return lambda texts: tuple(zip(*[scanner.judge(t or "") for t in texts], strict=True))


def scan(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = tuple(TEMPLATES),
    phrases: Mapping[str, str] = PHRASES,
    text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add the licence wording of each whole text: `n_words`, `phrases`, `spans` and `score`.

    `phrases` lists every place (first and last word, from 0) where a phrase's words stand together.
    `spans` lists stretches that cover at least LEAST_COVERED of a template's words in order. `score`
    is the largest covered share of any template, and 1 with any phrase. Null and empty texts have no
    words and score 0. Result columns replace input columns of the same names.
    """
    return map_texts(documents, lambda: _scorer(templates, phrases), RESULTS, text_col, keep)
