"""Texts by which well-known licences are recognised."""

from __future__ import annotations

import re
from importlib.resources import files

# SPDX identifier -> names under which notices refer to the licence.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
}

# What a one-line notice says around the name of the licence.
PHRASES = [
    "{verb} under {name}",
    "{verb} under the {name}",
    "This {work} is {verb} under {name}",
    "This {work} is {verb} under the {name}",
]
VERBS = ["licensed", "released", "distributed", "available"]
WORKS = ["work", "software", "project", "program", "file", "document", "text"]

# Complete licence texts.
MIT = """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

ISC = """ISC License

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""


# Where the terms end and advice on how to use the licence begins.
TERMS_END = re.compile(r"\n *END OF TERMS AND CONDITIONS *\n")
# Headings under which short licences are given besides their name.
HEADINGS = ["{name}", "The {name}", "The {name} ({short})", "{name} ({short})"]
LATER = re.compile(r"either (version \d) of the License, or\s+\(at your option\) any later version")


def full_text(license_id: str) -> str:
    """The complete text of a licence in ``NAMES``."""
    own = {"MIT": MIT, "ISC": ISC}
    return own.get(license_id) or files(__package__).joinpath("license_texts", f"{license_id}.txt").read_text("utf-8")


def _forms(license_id: str) -> list[str]:
    """The forms in which the complete text of a licence is handed on."""
    text = full_text(license_id)
    if license_id in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"):
        body = text.partition("\n\n")[2] if license_id in ("MIT", "ISC") else text
        headings = [h.format(name=name, short=license_id.split("-")[0]) for name in NAMES[license_id] for h in HEADINGS]
        bodies = {body, re.sub(r"(?m)^\d\. ", "* ", body)}
        return [f"{heading}\n\n{b}" for heading in ["", *headings] for b in bodies]
    terms = TERMS_END.split(text)[0]
    forms = [text, terms, f"{terms}\nEND OF TERMS AND CONDITIONS"]
    if license_id.startswith("CC-"):
        # The licence proper stands between remarks on Creative Commons.
        title, _, terms, _ = re.split(r"\n=+\n", text)
        forms += [terms, f"{title}\n{terms}"]
    return forms


def header_notices() -> list[tuple[str, str]]:
    """``(SPDX identifier, text)`` of the notices that licences ask to put at the head of files."""
    apache, mpl = full_text("Apache-2.0"), full_text("MPL-2.0")
    notices = [
        ("Apache-2.0", apache[apache.index("Licensed under the Apache License") :]),
        ("MPL-2.0", re.search(r"This Source Code Form is subject to.*?MPL/2\.0/\.", mpl, re.DOTALL)[0]),
    ]
    program = {i: re.search(r"This program is free software.*?(licenses/>|USA)\.", full_text(i), re.DOTALL)[0] for i in ("GPL-2.0-only", "GPL-3.0-only", "AGPL-3.0-only")}
    program["LGPL-3.0-only"] = program["GPL-3.0-only"].replace("GNU General", "GNU Lesser General")
    for license_id, notice in program.items():
        address = re.sub(r"if not, write to.*", "If not, see <https://www.gnu.org/licenses/>.", notice, flags=re.DOTALL)
        for text in {notice, address}:
            notices.append((license_id.replace("-only", "-or-later"), text))
            notices += [(license_id, LATER.sub(only, text)) for only in (r"\1 of the License", r"\1")]
    return notices


def known_texts() -> list[tuple[str, str]]:
    """``(SPDX identifier, text)`` of every full text, header notice and one-line notice."""
    texts = [(license_id, form) for license_id in NAMES for form in _forms(license_id)] + header_notices()
    for license_id, names in NAMES.items():
        texts.append((license_id, f"SPDX-License-Identifier: {license_id}"))
        for name in names:
            for phrase in PHRASES:
                for verb in VERBS:
                    for work in WORKS if "{work}" in phrase else [""]:
                        texts.append((license_id, phrase.format(verb=verb, name=name, work=work)))
    return texts
