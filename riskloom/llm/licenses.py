"""License scans: known phrases, and license notices matched against marked-up templates.

A template is the whole wording of a license or notice with markup, as license
lists publish them: ``<<optional>> ... <</optional>>`` may be missing, one side
of ``<<either>> ... <<or>> ... <</either>>`` stands there, and ``<<any N>>`` stands
for up to N words of the licensor's own (names, years).
Each template compiles into an automaton over words. A text matches where every
mandatory word stands in order, with nothing in between that the markup does not allow.
Case and punctuation are ignored, as matching guidelines for licenses ask.

Null and empty texts have no words and no labels. Overlapping phrases all
count. Repeated rows each give a row. Texts are read whole; time grows with
their length times that of a template at most.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Parts that several licenses share.
MIT_GRANT = """<<optional>>Copyright (c) <<any 12>><</optional>> Permission is hereby granted, free of charge, to any person
    obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
    sell copies of the Software, and to permit persons to whom the Software is furnished to do so"""
MIT_NOTICE_KEPT = """, subject to the following conditions: The above copyright notice and this permission notice
    <<optional>>(including the next paragraph)<</optional>> shall be included in all copies or substantial portions of the Software."""
MIT_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
    THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND <<either>>NONINFRINGEMENT<<or>>NON-INFRINGEMENT<</either>>.
    IN NO EVENT SHALL <<any 12>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
    OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE"""
ISC_GRANT = """Permission to use, copy, modify, and<<optional>>/or<</optional>> distribute this software for any purpose with or
    without fee is hereby granted"""
ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND <<any 12>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
    IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<any 12>> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
    CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
    NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE"""

GNU_LICENSES = {"gpl": "", "lgpl": "<<either>>Lesser<<or>>Library<</either>>", "agpl": "Affero"}

# What each Creative Commons license adds to attribution. All six end with the version, so none matches within another.
NON_COMMERCIAL = "<<either>>NonCommercial<<or>>Non-Commercial<</either>>"
SHARE_ALIKE = "<<either>>ShareAlike<<or>>Share Alike<</either>>"
NO_DERIVATIVES = "<<either>>NoDerivatives<<or>>NoDerivs<<or>>No Derivatives<<or>>No Derivative Works<</either>>"
CC_LICENSES = {
    "cc-by": "", "cc-by-sa": SHARE_ALIKE, "cc-by-nd": NO_DERIVATIVES, "cc-by-nc": NON_COMMERCIAL,
    "cc-by-nc-sa": NON_COMMERCIAL + SHARE_ALIKE, "cc-by-nc-nd": NON_COMMERCIAL + NO_DERIVATIVES}
CC_VERSION = "<<either>>1.0<<or>>2.0<<or>>2.5<<or>>3.0<<or>>4.0<</either>>"

# Wording of public licenses and license notices.
TEMPLATES = {
    "mit": MIT_GRANT + MIT_NOTICE_KEPT + MIT_WARRANTY,
    "mit-0": MIT_GRANT + ". " + MIT_WARRANTY,
    "json": MIT_GRANT + MIT_NOTICE_KEPT + " The Software shall be used for Good, not Evil. " + MIT_WARRANTY,
    "mit-notice": """<<optional>>This <<any 3>> is<</optional>> <<optional>>released<</optional>>
        <<optional>>licensed<</optional>> <<optional>>distributed<</optional>> under the <<optional>>terms of
        the<</optional>> MIT <<optional>>open source<</optional>> License""",
    "apache-2": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use <<any 4>> except in
        compliance with the License. You may obtain a copy of the License at <<any 12>> Unless required by applicable law or agreed
        to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations
        under the License""",
    "bsd": """Redistribution and use <<optional>>of this software<</optional>> in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met: <<optional>>1.<</optional>>
        <<optional>>a.<</optional>> Redistributions of source code must retain the above copyright notice, this list of conditions and
        the following disclaimer. <<optional>>2.<</optional>> <<optional>>b.<</optional>> Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution. <<optional>><<optional>>3.<</optional>> All advertising materials mentioning
        features or use of this software must display the following acknowledgement: This product includes software developed by
        <<any 20>><</optional>> <<optional>><<optional>>3.<</optional>> <<optional>>4.<</optional>> <<optional>>c.<</optional>>
        <<either>>Neither the <<any 20>> nor the names of <<any 12>><<or>>The <<any 12>> may not<<or>>The names of <<any 12>> may
        not<</either>> <<optional>>may<</optional>> be used to endorse or promote products derived from this software without
        specific prior written permission.<</optional>> THIS SOFTWARE IS PROVIDED BY <<any 20>> "AS IS" AND ANY EXPRESS OR IMPLIED
        WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
        ARE DISCLAIMED. IN NO EVENT SHALL <<any 20>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
        CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
        PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
        TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
        POSSIBILITY OF SUCH DAMAGE""",
    **{label: f"""under the terms of the GNU {name} General Public License <<optional>>version <<any 2>><</optional>>
        as published by the Free Software Foundation""" for label, name in GNU_LICENSES.items()},
    "mpl-2": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at""",
    **{label: f"""licensed under <<either>>a<<or>>the<</either>> Creative Commons Attribution {terms}
        <<optional>>{CC_VERSION} <<any 3>><</optional>> License""" for label, terms in CC_LICENSES.items()},
    **{f"{label}-notice": f"licensed under <<optional>>a<</optional>> <<optional>>the<</optional>> {label} {CC_VERSION}"
       for label in CC_LICENSES},
    "isc": ISC_GRANT + """, provided that the above copyright notice and this permission notice appear in all copies. """ + ISC_WARRANTY,
    "0bsd": ISC_GRANT + ". " + ISC_WARRANTY,
}
# A notice that names a license stands for it.
LABEL_OF = {"mit-notice": "mit"} | {f"{label}-notice": label for label in CC_LICENSES}


def words_of(text: str) -> list[str]:
    """The lower-case words of a text; only A to Z change case."""
    return WORD.findall(text.translate(LOWER))


class TokenAutomaton:
    """An automaton over words; state k waits for ``words[k]`` or follows a free move."""

    def __init__(self, template: str):
        self.moves: list[tuple[str | None, int]] = []  # (word, next state); "" is any word, None is no word
        self.free: dict[int, list[int]] = {}
        opened: list[int] = []
        sides: list[list[int]] = []  # where the sides of each open choice end
        self.needed: set[str] = set()
        for markup, count, word in re.findall(r"<<(/?optional|/?either|or|any (\d+))>>|([^\s<]+)", template):
            if markup == "optional":
                opened.append(len(self.moves))
            elif markup == "/optional":
                self.free.setdefault(opened.pop(), []).append(len(self.moves))
            elif markup == "either":
                opened.append(len(self.moves))
                sides.append([])
            elif markup == "or":
                sides[-1].append(len(self.moves))
                self.moves.append((None, 0))  # no word leads from one side into the next
                self.free.setdefault(opened[-1], []).append(len(self.moves))
            elif markup == "/either":
                opened.pop()
                for end in sides.pop():
                    self.free.setdefault(end, []).append(len(self.moves))
            elif markup:
                after = len(self.moves) + int(count)
                for state in range(len(self.moves), after):
                    self.free.setdefault(state, []).append(after)
                    self.moves.append(("", state + 1))
            else:
                for part in words_of(word):
                    self.moves.append((part, len(self.moves) + 1))
                    if not opened:
                        self.needed.add(part)
        self.final = len(self.moves)
        self.begin = self._reach({0})
        self.first_words = {self.moves[state][0] for state in self.begin if state < self.final}

    def _reach(self, states: set[int]) -> set[int]:
        """The states that free moves lead to, with the given ones."""
        waiting, reached = list(states), set(states)
        while waiting:
            for after in self.free.get(waiting.pop(), ()):
                if after not in reached:
                    reached.add(after)
                    waiting.append(after)
        return reached

    def match(self, words: list[str], start: int) -> int | None:
        """The end of the shortest match that starts at a word, or None."""
        states = self.begin
        for at in range(start, len(words)):
            if self.final in states:
                return at
            word = words[at]
            states = {self.moves[state][1] for state in states if self.moves[state][0] in ("", word)}
            if not states:
                return None
            states = self._reach(states)
        return len(words) if self.final in states else None


class LicenseScanner:
    """Finds phrases and template matches in a text."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]):
        self.phrases = [(tuple(words_of(phrase)), label) for phrase, label in phrases.items()]
        self.templates = [(LABEL_OF.get(name, name), TokenAutomaton(text)) for name, text in templates.items()]

    def scan(self, text: str) -> tuple:
        words = words_of(text)
        present = set(words)
        starts, base = [], set()
        for phrase, label in self.phrases:
            if present.issuperset(phrase):
                found = [at for at in _places(words, phrase[0]) if tuple(words[at:at + len(phrase)]) == phrase]
                starts += found
                base |= {label} if found else set()
        labels, matches = set(base), []
        for label, automaton in self.templates:
            # the words that stand outside the markup are all needed
            if present.issuperset(automaton.needed):
                for first in sorted(automaton.first_words & present):
                    for at in _places(words, first):
                        if (end := automaton.match(words, at)) is not None:
                            labels.add(label)
                            matches.append(f"{label}:{at}:{end}")
        score = 1.0 if matches else 0.5 if starts else 0.0
        return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(base)), ",".join(sorted(labels)), score, sorted(set(matches)))


def _places(words: list[str], word: str) -> Iterator[int]:
    at = -1
    try:
        while True:
            at = words.index(word, at + 1)
            yield at
    except ValueError:
        return


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its license labels and where they come from.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    phrases, counted in words from 0; ``labels`` adds the templates' labels,
    ``matches`` lists them as label:start:end, and ``score`` is 1 for a
    template match, 0.5 for phrases alone and 0 for neither.
    """
    phrases, templates = PHRASES if phrases is None else phrases, TEMPLATES if templates is None else templates

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(phrases, templates)
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.string())]
        for batch in batches:
            found = zip(*(scanner.scan(text or "") for text in batch.column(1).to_pylist()), strict=True)
            columns = [pa.array(column, kind) for column, kind in zip(found, kinds, strict=True)] if batch.num_rows else [
                pa.array([], kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [
                id_column, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "matches"])

    chosen = docs.select(id_column, text_column)
    return chosen.mapInArrow(scan, f"""`{id_column}` {chosen.dtypes[0][1]}, n_words long, n_base long, first_word long,
        last_word long, base_labels string, labels string, score double, matches array<string>""")
