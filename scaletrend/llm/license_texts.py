"""Reference texts and notices for common public licences, keyed by SPDX identifier."""

from collections.abc import Iterator
from itertools import product

ALL_RIGHTS_RESERVED = "All rights reserved."

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

# Full text and optional titles of each short licence.
_SHORT_LICENSES = {
    "MIT": (_MIT, ["MIT License", "The MIT License", "The MIT License (MIT)"]),
    "ISC": (_ISC.format(condition=_ISC_CONDITION), ["ISC License", "The ISC License"]),
    "0BSD": (_ISC.format(condition=""), ["BSD Zero Clause License", "Zero-Clause BSD"]),
    "BSD-2-Clause": (_BSD.format(third_clause=""), ["BSD 2-Clause License"]),
    "BSD-3-Clause": (
        _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
        ["BSD 3-Clause License"],
    ),
}

# SPDX prefix, name and versions of each versioned licence family.
_GNU_FAMILIES = [
    ("GPL", "GNU General Public License", ["2.0", "3.0"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]),
    ("AGPL", "GNU Affero General Public License", ["3.0"]),
]
_OTHER_FAMILIES = [
    ("GFDL", "GNU Free Documentation License", ["1.2", "1.3"]),
    ("Apache", "Apache License", ["2.0"]),
    ("MPL", "Mozilla Public License", ["1.1", "2.0"]),
    ("EPL", "Eclipse Public License", ["1.0", "2.0"]),
]

# Creative Commons conditions and their valid combinations.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_LICENSES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]

# One-line notices have the form "<subject> <verb> under <licence name>".
_NOTICE_SUBJECTS = [
    "",
    *(
        f"This {work} is"
        for work in (
            "work",
            "software",
            "project",
            "file",
            "code",
            "content",
            "article",
        )
    ),
]
_NOTICE_VERBS = ["licensed", "released", "distributed", "published", "available"]

# Canonical digest and length of licences too long to inline. Apache-2.0 is listed with and without its appendix.
LONG_LICENSES = [
    (
        "f0b47e070076fbadc6fc884f72d48d8a8c345528f299ecd1db544f36e2ab3724",
        8303,
        "Apache-2.0",
    ),
    (
        "3b58534d94fb2c36c84c512f0c3c584ef5ea31b4f18b3cf379bc02561470d173",
        7441,
        "Apache-2.0",
    ),
    (
        "42009458afceba00cf6ebab5377fb4f7f1e3af6238227ec9745f5435b37d39b0",
        5586,
        "CC0-1.0",
    ),
    (
        "bd940808b6faa6b5444b293ec2865f1b5d5439bb54d930d2d268e075982acb1a",
        16317,
        "GFDL-1.2",
    ),
    (
        "a07ff25b1f9d066e79fa58c16ee1749bd0e08ff61b20d1f256f82413be85c8ad",
        18340,
        "GFDL-1.3",
    ),
    (
        "547288742b0e0fa0b500ce50d3b7a046966387bede6327ded8885e301a95cf75",
        14131,
        "GPL-2.0",
    ),
    (
        "95fe83a80c9559b451dab0d9edde0adfe9195a18619cc62b80d2809b869fa626",
        27820,
        "GPL-3.0",
    ),
    (
        "1b70113016ab00155b98042553fca5383af15b62530c16f6cd8ca421209bc1b7",
        20896,
        "LGPL-2.1",
    ),
    (
        "6dca226c7daa7a3ba7eeba5ed5231f28dea8b4f6490b0fb125c3678458200fd6",
        5901,
        "LGPL-3.0",
    ),
    (
        "a53e08456346528e24f92e8a028cbc03aaa551dc488982faf17768ed9121eed0",
        18652,
        "MPL-1.1",
    ),
    (
        "18a0ba23a83cc45253b81a80e454632923085d8eb72fdd8058b4eac62679baa3",
        11930,
        "MPL-2.0",
    ),
]


def iter_license_variants() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for each known variant of a licence's text, header or notice."""
    for license_id, (text, titles) in _SHORT_LICENSES.items():
        yield from ((license_id, f"{title}\n\n{text}") for title in ["", *titles])
    yield "Apache-2.0", _APACHE_HEADER
    yield "Apache-2.0", _APACHE_HEADER.partition("\n\n")[0]
    yield "MPL-2.0", _MPL_HEADER
    yield "Unlicense", "This is free and unencumbered software released into the public domain."
    yield "LicenseRef-All-Rights-Reserved", ALL_RIGHTS_RESERVED
    for (prefix, name, versions), work in product(
        _GNU_FAMILIES, ["program", "library"]
    ):
        for version in versions:
            header = _GNU_HEADER.format(
                work=work, name=name, version=version.removesuffix(".0")
            )
            yield f"{prefix}-{version}-or-later", header
    for license_id, aliases in _iter_license_aliases():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for name in [license_id, f"{license_id} License", *aliases]:
            yield license_id, f"License: {name}"
            for subject, verb, article in product(
                _NOTICE_SUBJECTS, _NOTICE_VERBS, ["", "the", "a"]
            ):
                yield license_id, f"{subject} {verb} under {article} {name}"


def _iter_license_aliases() -> Iterator[tuple[str, list[str]]]:
    """Yield each SPDX identifier with its aliases."""
    for license_id in [*_SHORT_LICENSES, "Unlicense", "Zlib"]:
        yield license_id, []
    for prefix, name, versions in _GNU_FAMILIES + _OTHER_FAMILIES:
        for version in versions:
            alias_parts = product(
                [prefix, name],
                ["version", "v", ""],
                {version, version.removesuffix(".0")},
            )
            yield f"{prefix}-{version}", [" ".join(parts) for parts in alias_parts]
    for prefix, _, versions in _GNU_FAMILIES:
        yield from (
            (f"{prefix}-{version}-{suffix}", [])
            for version, suffix in product(versions, ["only", "or-later"])
        )
    yield "CC0-1.0", ["CC0", "CC0 1.0 Universal"]
    for code in _CC_LICENSES:
        name = f"Creative Commons {'-'.join(_CC_CONDITIONS[condition] for condition in code.split('-'))} 4.0"
        yield f"CC-{code}-4.0", [
            name,
            f"{name} License",
            f"{name} International License",
        ]
