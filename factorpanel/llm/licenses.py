"""Finding licence notices and texts, in DataFrame expressions only.

Every line and every paragraph of a text is a passage. Passages and templates are
lower-cased and reduced to letters and digits, and compared by the Dice coefficient of
their sets of word bigrams. Sets of a and b bigrams reach a coefficient t only if b lies
between a * t / (2 - t) and a * (2 - t) / t, so a passage meets few templates. One that has none
of a template's telling words can't share enough bigrams with it either.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, functions as F

#: Notices by which works name their licence, and the texts of short licences.
TEMPLATES: Mapping[str, Sequence[str]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0"),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:"),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause"),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License.",
        "SPDX-License-Identifier: BSD-2-Clause"),
    "ISC": (
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: Unlicense"),
    "BSL-1.0": (
        "Distributed under the Boost Software License, Version 1.0.",
        "SPDX-License-Identifier: BSL-1.0"),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at https://www.eclipse.org/legal/epl-2.0",
        "Licensed under the Eclipse Public License, version 2.0.",
        "SPDX-License-Identifier: EPL-2.0"),
    "GPL-2.0": (
        "Licensed under the GNU General Public License, version 2.",
        "SPDX-License-Identifier: GPL-2.0-only",
        "SPDX-License-Identifier: GPL-2.0-or-later"),
    "GPL-3.0": (
        "Licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "SPDX-License-Identifier: GPL-3.0-only",
        "SPDX-License-Identifier: GPL-3.0-or-later"),
    "LGPL-2.1": (
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: LGPL-2.1-only",
        "SPDX-License-Identifier: LGPL-2.1-or-later"),
    "LGPL-3.0": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "SPDX-License-Identifier: LGPL-3.0-only",
        "SPDX-License-Identifier: LGPL-3.0-or-later"),
    "AGPL-3.0": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0-only",
        "SPDX-License-Identifier: AGPL-3.0-or-later"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0"),
    "CC-BY-4.0": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0."),
    "CC-BY-SA-4.0": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0."),
    "CC-BY-NC-4.0": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
        "License.",
        "Licensed under CC BY-NC 4.0."),
    "CC-BY-ND-4.0": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International "
        "License.",
        "Licensed under CC BY-ND 4.0."),
    "CC-BY-NC-SA-4.0": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International "
        "License.",
        "Licensed under CC BY-NC-SA 4.0."),
    "CC-BY-NC-ND-4.0": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International "
        "License.",
        "Licensed under CC BY-NC-ND 4.0."),
    "CC0-1.0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work.",),
    "proprietary": ("All rights reserved.",),
}


def _bigrams(text: str) -> list[str]:
    words = re.sub(r"[^a-z0-9\n]+", " ", text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _telling(bigrams: list[str], threshold: float) -> set[str]:
    """Words, long ones first, of which any passage similar enough to a template has one."""
    telling: set[str] = set()
    left = bigrams
    while len(left) >= len(bigrams) * threshold / (2 - threshold):
        telling.add(max({w for b in left for w in b.split()}, key=lambda w: (len(w), w)))
        left = [b for b in left if not telling & set(b.split())]
    return telling


def license_notices(docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES,
                    threshold: float = 0.8) -> DataFrame:
    """Licences that the rows of ``docs`` (doc_id, text) name or quote.

    Returns doc_id, n_notices and notices, an array of (license_id, similarity, passage)
    in the order of the text. A passage is given once, with its most similar licence and
    the first name in alphabetical order on a tie. A null or empty text has none; every
    row gives one row, repeated ones too, and further columns are ignored. Templates need
    two words at least, and as they stand in the plan there should be hundreds at most.
    """
    known = [(name, _bigrams(t)) for name, texts in sorted(templates.items()) for t in texts]
    if not all(b for _, b in known):
        raise ValueError("a template needs two words at least")
    low, high = threshold / (2 - threshold), (2 - threshold) / threshold
    telling = ", ".join(f"'{w}'" for w in sorted(set().union(*(_telling(b, threshold) for _, b in known))))
    sizes = " OR ".join(sorted({f"size(p.bigrams) BETWEEN {len(b) * low} AND {len(b) * high}" for _, b in known}))

    def dice(name: str, bigrams: list[str]) -> str:
        listed = ", ".join(f"'{b}'" for b in bigrams)
        return (f"CASE WHEN size(p.bigrams) BETWEEN {len(bigrams) * low} AND {len(bigrams) * high} THEN struct(2D * "
                f"size(array_intersect(p.bigrams, array({listed}))) / (size(p.bigrams) + {len(bigrams)}) AS similarity, "
                f"'{name}' AS license_id) END")

    found = docs.select("doc_id", F.regexp_replace(F.lower("text"), r"[^a-z0-9\n ]+", " ").alias("plain")).select(
        "doc_id", F.expr(r"""array_distinct(transform(
            concat(split(plain, '\n'), split(plain, '\n *\n')), x -> replace(x, '\n', ' ')))""").alias("passages"))
    found = found.select("doc_id", F.expr(f"""transform(
        filter(transform(passages, x -> array_remove(split(x, ' '), '')), w -> size(w) > 1 AND arrays_overlap(w, array({telling}))),
        w -> struct(w AS words, array_distinct(transform(sequence(0, size(w) - 2),
            i -> concat(w[i], ' ', w[i + 1]))) AS bigrams))""").alias("passages"))
    found = found.select("doc_id", F.expr(f"""transform(filter(passages, p -> {sizes}), p -> struct(
        array_join(p.words, ' ') AS passage,
        array_sort(array_compact(array({', '.join(dice(*k) for k in known)})), (a, b) -> CASE
            WHEN a.similarity > b.similarity THEN -1 WHEN a.similarity < b.similarity THEN 1
            WHEN a.license_id < b.license_id THEN -1 WHEN a.license_id > b.license_id THEN 1 ELSE 0 END)[0] AS best))""")
        .alias("passages"))
    notices = F.expr(f"""transform(filter(coalesce(passages, array()), p -> p.best.similarity >= {threshold}),
        p -> struct(p.best.license_id, p.best.similarity, p.passage))""")
    return found.select("doc_id", notices.alias("notices")).select(
        "doc_id", F.size("notices").alias("n_notices"), "notices")
