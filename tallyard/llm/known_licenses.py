"""The default catalogue of licence texts and one-line notices, each with its SPDX identifier."""

from collections.abc import Iterator
from itertools import product

_ALL_RIGHTS_RESERVED = "All rights reserved."

# Full texts of short licences, and standard headers of long ones.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_THIRD_CONDITION = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_BODIES = {
    "MIT": MIT,
    "ISC": f"{_ISC_GRANT}, {_ISC_CONDITION}.\n{_ISC_DISCLAIMER}",
    "0BSD": f"{_ISC_GRANT}.\n{_ISC_DISCLAIMER}",
    "BSD-2-Clause": f"{_BSD_CONDITIONS}\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS}\n{_BSD_THIRD_CONDITION}\n{_BSD_DISCLAIMER}",
    "Apache-2.0": _APACHE_HEADER,
}

# Fragments combined into common notices, such as "This work is licensed under the MIT License".
_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
    "Text is",
)
_VERBS = ("licensed", "released", "distributed", "available")
_PREPOSITIONS = ("under", "under a", "under the", "under the terms of the")

# Licence families whose names are generated from a pattern.
_GNU_VARIANTS = {
    "GPL": ("", ("2.0", "3.0")),
    "LGPL": ("Lesser", ("2.1", "3.0")),
    "AGPL": ("Affero", ("3.0",)),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield a ``(license_id, text)`` pair for each known text variant of each licence."""
    aliases = _build_license_aliases()
    for license_id, body in _BODIES.items():
        titles = [
            "",
            *aliases[license_id],
            *(f"The {name} ({license_id})" for name in aliases[license_id]),
        ]
        yield from (
            (license_id, "\n".join(lines))
            for lines in product(titles, ("", _ALL_RIGHTS_RESERVED), [body])
        )
    for license_id, names in aliases.items():
        notices = product(_SUBJECTS, _VERBS, _PREPOSITIONS, [license_id, *names])
        yield from ((license_id, " ".join(words)) for words in notices)
        yield license_id, f"SPDX-License-Identifier: {license_id}"
    yield "LicenseRef-All-Rights-Reserved", _ALL_RIGHTS_RESERVED
    yield "LicenseRef-Public-Domain", "This work is in the public domain."
    yield "Unlicense", "This is free and unencumbered software released into the public domain."


def _build_license_aliases() -> dict[str, list[str]]:
    aliases = {
        "MIT": ["MIT License"],
        "ISC": ["ISC License"],
        "0BSD": ["BSD Zero Clause License"],
        "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
        "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
        "Apache-2.0": [
            "Apache License 2.0",
            "Apache 2.0 License",
            'Apache License 2.0 (the "License")',
        ],
        "MPL-2.0": ["Mozilla Public License 2.0"],
        "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    }
    for kind, (qualifier, versions) in _GNU_VARIANTS.items():
        for version in versions:
            aliases[f"{kind}-{version}"] = [
                f"GNU {qualifier} General Public License {version}",
                f"GNU {kind} {version}",
            ]
    for kind, (version, scope) in product(_CC_VARIANTS, _CC_VERSIONS.items()):
        name = f"Creative Commons {'-'.join(_CC_TERMS[term] for term in kind.split('-'))} {version}"
        aliases[f"CC-{kind}-{version}"] = [
            f"CC {kind} {version} License",
            f"{name} License",
            f"{name} {scope} License",
        ]
    return aliases
