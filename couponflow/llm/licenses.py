"""Find licence notices with a positional index of the templates' rarest words.

Every template has a key phrase that its notice must hold.  Word frequencies over all documents say which
words of each phrase are rarest; a small table lists the templates and positions these have.  A document's
words are looked up there, the places on which a phrase's rarest words agree are kept, the phrase is
verified and the rest of the notice compared.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponflow.llm.spans import let

#: A word: digits, letters and everything beyond ASCII, in lower-cased text.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


#: Words of each key phrase that are looked up; they must agree on where the phrase starts.
PROBES = 2


@dataclass(frozen=True)
class Template:
    """A licence's label, its key phrase, and a usual notice that holds the phrase once.

    ``named`` says that the phrase is the licence's name.  Words of the notice count up to ``drift``
    places off, as list numbers, holders' names and small changes shift what follows them.
    """

    label: str
    phrase: str
    notice: str
    named: bool = False
    drift: int = 12

    @property
    def words(self) -> list[str]:
        return self.phrase.split()

    @property
    def before(self) -> int:
        """Words of the notice before its phrase."""
        return len(self.notice.partition(self.phrase)[0].split())


def _name(label: str, phrase: str, notice: str) -> Template:
    return Template(label, phrase, notice, named=True, drift=0)


def _gnu(label: str, subject: str, name: str) -> Template:
    phrase = f"modify it under the terms of the gnu {name} public license"
    return Template(
        label,
        phrase,
        f"this {subject} is free software you can redistribute it and or {phrase} as published by the free software "
        "foundation either version of the license or at your option any later version",
    )


#: Licences whose names are well known, with the wording that usually introduces them.
NAMES = (
    _name("gpl", "gnu general public license", "licensed under the gnu general public license version"),
    _name("apache", "apache license", "licensed under the apache license version"),
    _name("cc-by", "cc by", "licensed under cc by"),
    _name("mit", "mit license", "released under the mit license"),
    _name("bsd", "bsd license", "released under the bsd license"),
    _name("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
    _name("reserved", "all rights reserved", "all rights reserved"),
    _name("lgpl", "gnu lesser general public license", "licensed under the gnu lesser general public license version"),
    _name("lgpl", "gnu library general public license", "licensed under the gnu library general public license version"),
    _name("agpl", "gnu affero general public license", "licensed under the gnu affero general public license version"),
)
#: The notices themselves, which often stand without the licence's name.
NOTICES = (
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions the above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the software the "
        "software is provided as is without warranty of any kind express or implied including but not limited to the "
        "warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the "
        "authors or copyright holders be liable for any claim damages or other liability whether in an action of "
        "contract tort or otherwise arising from out of or in connection with the software or the use or other dealings "
        "in the software",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met redistributions of source code must retain the above copyright notice this list of "
        "conditions and the following disclaimer redistributions in binary form must reproduce the above copyright "
        "notice this list of conditions and the following disclaimer in the documentation and or other materials "
        "provided with the distribution this software is provided by the copyright holders and contributors as is and "
        "any express or implied warranties including but not limited to the implied warranties of merchantability and "
        "fitness for a particular purpose are disclaimed in no event shall the copyright holder or contributors be "
        "liable for any direct indirect incidental special exemplary or consequential damages including but not limited "
        "to procurement of substitute goods or services loss of use data or profits or business interruption however "
        "caused and on any theory of liability whether in contract strict liability or tort including negligence or "
        "otherwise arising in any way out of the use of this software even if advised of the possibility of such damage",
        drift=40,
    ),
    Template(
        "isc",
        "distribute this software for any purpose with or without fee is hereby granted",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies the software "
        "is provided as is and the author disclaims all warranties with regard to this software including all implied "
        "warranties of merchantability and fitness in no event shall the author be liable for any special direct "
        "indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits whether "
        "in an action of contract negligence or other tortious action arising out of or in connection with the use or "
        "performance of this software",
    ),
    Template(
        "apache",
        "you may not use this file except in compliance with the license",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with "
        "the license you may obtain a copy of the license at www apache org licenses license 2 0 unless required by "
        "applicable law or agreed to in writing software distributed under the license is distributed on an as is basis "
        "without warranties or conditions of any kind either express or implied see the license for the specific "
        "language governing permissions and limitations under the license",
    ),
    Template(
        "mpl",
        "if a copy of the mpl was not distributed with this file",
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not "
        "distributed with this file you can obtain one at mozilla org mpl 2 0",
    ),
    _gnu("gpl", "program", "general"),
    _gnu("lgpl", "library", "lesser general"),
    _gnu("lgpl", "library", "library general"),
    _gnu("agpl", "program", "affero general"),
    Template(
        "cc-by",
        "creative commons attribution 4 0 international license",
        "this work is licensed under a creative commons attribution 4 0 international license",
    ),
    Template(
        "cc-by",
        "creative commons attribution 3 0 unported license",
        "this work is licensed under a creative commons attribution 3 0 unported license",
    ),
    Template(
        "unlicense",
        "free and unencumbered software released into the public domain",
        "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use "
        "compile sell or distribute this software either in source code form or as a compiled binary for any purpose "
        "commercial or non commercial and by any means",
    ),
    Template(
        "zlib",
        "in no event will the authors be held liable for any damages arising from the use of this software",
        "this software is provided as is without any express or implied warranty in no event will the authors be held "
        "liable for any damages arising from the use of this software permission is granted to anyone to use this "
        "software for any purpose including commercial applications and to alter it and redistribute it freely subject "
        "to the following restrictions",
    ),
    Template(
        "boost",
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the software",
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license the software to use reproduce display distribute execute and "
        "transmit the software and to prepare derivative works of the software",
    ),
)
TEMPLATES = NAMES + NOTICES
PLACES = "array<struct<label:string,word:int,score:double,named:boolean>>"


def words_of(text: Column) -> Column:
    """The words of a text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def word_weights(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> dict[str, float]:
    """Inverse document frequency of each word of the templates, over all of ``docs``."""
    vocabulary = sorted({w for t in templates for w in t.notice.split()})
    held = F.array_intersect(_texts(vocabulary), words_of(F.coalesce("text", F.lit(""))))
    # The empty word stands for every document.
    counts = dict(docs.select(F.explode(F.array_append(held, F.lit(""))).alias("word")).groupBy("word").count().collect())
    return {w: math.log((1 + counts.get("", 0)) / (1 + counts.get(w, 0))) + 1e-3 for w in vocabulary}


def _texts(words: list[str]) -> Column:
    """The words as one constant array."""
    return F.split(F.lit(" ".join(words)), " ")


def probes(template: Template, weights: dict[str, float]) -> list[int]:
    """Positions of the rarest words of the template's phrase, rarest first."""
    return sorted(range(len(template.words)), key=lambda i: -weights[template.words[i]])[:PROBES]


def _verified(words: Column, starts: Column, template: Template, weights: dict[str, float]) -> Column:
    """Those of ``starts`` where the whole phrase stands, with how much of the notice is around it."""
    notice = template.notice.split()
    total = sum(weights[w] for w in notice)
    shares = _texts([repr(weights[w] / total) for w in notice]).cast("array<double>")

    def score(at: Column) -> Column:
        def missing(w: Column, i: Column) -> Column:
            expected = at - template.before + i
            first = F.greatest(expected - template.drift, F.lit(0))
            near = F.slice(words, first + 1, F.greatest(expected + template.drift + 1 - first, F.lit(0)))
            return F.when(F.array_contains(near, w), 0.0).otherwise(F.get(shares, i))

        lost = F.aggregate(F.transform(_texts(notice), missing), F.lit(0.0), lambda a, b: a + b)
        return F.greatest(F.lit(0.0), 1 - lost)

    phrase = _texts(template.words)
    whole = F.filter(starts, lambda at: F.slice(words, at + 1, len(template.words)) == phrase)
    return F.transform(
        whole,
        lambda at: F.struct(
            F.lit(template.label).alias("label"), at.alias("word"), score(at).alias("score"), F.lit(template.named).alias("named")
        ),
    )


def _postings(templates: tuple[Template, ...], weights: dict[str, float]) -> dict[str, list[Column]]:
    """Where the phrases' rarest words stand: by word, the template, the word's rank there and its position."""
    table: dict[str, list[Column]] = {}
    for n, t in enumerate(templates):
        for rank, i in enumerate(probes(t, weights)):
            place = F.struct(F.lit(n).alias("template"), F.lit(rank).alias("rank"), F.lit(i).alias("position"))
            table.setdefault(t.words[i], []).append(place)
    return table


def _places(words: Column, templates: tuple[Template, ...], weights: dict[str, float]) -> Column:
    postings = _postings(templates, weights)
    table = F.create_map(*[x for w, places in postings.items() for x in (F.lit(w), F.array(*places))])
    held = F.filter(
        F.transform(words, lambda w, i: F.when(w.isin(*postings), F.struct(w.alias("word"), i.alias("at")))),
        lambda hit: hit.isNotNull(),
    )
    looked_up = F.flatten(
        F.transform(
            held,
            lambda hit: F.transform(
                table[hit["word"]],
                lambda p: F.struct(p["template"], p["rank"], (hit["at"] - p["position"]).alias("start")),
            ),
        )
    )

    def starts(hits: Column, n: int, rank: int) -> Column:
        own = F.filter(hits, lambda h: (h["template"] == n) & (h["rank"] == rank) & (h["start"] >= 0))
        return F.transform(own, lambda h: h["start"])

    def found(hits: Column, n: int) -> Column:
        agreed = reduce(F.array_intersect, [starts(hits, n, rank) for rank in range(len(probes(templates[n], weights)))])
        return _verified(words, agreed, templates[n], weights)

    everywhere = lambda hits: F.concat(*[found(hits, n) for n in range(len(templates))])
    return let(looked_up, lambda hits: F.when(F.size(hits) > 0, everywhere(hits)).otherwise(F.array()).cast(PLACES))


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """``doc_id``, ``text``, ``n_words`` and ``places``: label, word the phrase starts at, score, and
    whether the phrase is the licence's name.

    The score is the share of the notice, weighted by rarity, that stands around the phrase at its
    place; it is 1 for the whole notice.  A null text counts as empty; null ids and repeated rows pass
    through; other columns are left out.  A document of any length is read whole.
    """
    weights = word_weights(docs.select("text"), templates)
    words = words_of(F.coalesce("text", F.lit("")))
    found = let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            _places(w, templates, weights).alias("places"),
        ),
    )
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", found.alias("found"))
    return rows.select("doc_id", "text", "found.n_words", "found.places")
