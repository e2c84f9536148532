"""Templates for common licenses: full texts, notices, key paragraphs and standard one-line references."""

from __future__ import annotations

from typing import NamedTuple

from tidegate.llm.license_texts import FULL_TEXTS


class Template(NamedTuple):
    """A license text variant with its SPDX identifier and license family."""

    license: str
    family: str
    text: str


# License family -> SPDX identifier -> common aliases.
_LICENSE_NAMES_BY_FAMILY = {
    "public-domain": {
        "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
        "Unlicense": ["the Unlicense"],
    },
    "permissive": {
        "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
        "BSD-2-Clause": ["the BSD 2-Clause License"],
        "BSD-3-Clause": ["the BSD 3-Clause License"],
        "BSL-1.0": ["the Boost Software License, Version 1.0"],
        "CC-BY-4.0": [
            "CC BY 4.0",
            "a Creative Commons Attribution 4.0 International License",
        ],
        "ISC": ["the ISC License"],
        "MIT": ["the MIT License"],
        "Zlib": ["the zlib License"],
    },
    "copyleft": {
        "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
        "CC-BY-SA-4.0": [
            "CC BY-SA 4.0",
            "a Creative Commons Attribution-ShareAlike 4.0 International License",
        ],
        "EPL-2.0": ["the Eclipse Public License 2.0"],
        "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2"],
        "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3"],
        "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
        "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    },
    "restricted": {
        "CC-BY-NC-4.0": [
            "CC BY-NC 4.0",
            "a Creative Commons Attribution-NonCommercial 4.0 International License",
        ],
        "CC-BY-NC-ND-4.0": [
            "CC BY-NC-ND 4.0",
            "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        ],
        "CC-BY-NC-SA-4.0": [
            "CC BY-NC-SA 4.0",
            "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        ],
        "CC-BY-ND-4.0": [
            "CC BY-ND 4.0",
            "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        ],
        "LicenseRef-All-Rights-Reserved": [],
    },
}
_NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
]

_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions:
"""
_MIT_CONDITIONS = """
    The above copyright notice and this permission notice shall be included in all copies or substantial portions of
    the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
    LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
    SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
    CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
    IN THE SOFTWARE.
"""
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_NO_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
    DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
    WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
    USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_GRANT = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
    the License. You may obtain a copy of the License at
"""
_APACHE_DISCLAIMER = """
    Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
    an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License.
"""
_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License
    as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
    version.
"""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_MPL_NOTICE = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
    distributed with this file, You can obtain one at
"""
_EPL_NOTICE = """
    This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0,
    which is available at
"""
_AGPL_PREAMBLE = """
    The GNU Affero General Public License is a free, copyleft license for software and other kinds of works,
    specifically designed to ensure cooperation with the community in the case of network server software.
"""
# The Creative Commons licenses share most of their text. This opening paragraph distinguishes them.
_CC_ACCEPTANCE = """
    By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of
    this Creative Commons {} 4.0 International Public License ("Public License"). To the extent this Public License may
    be interpreted as a contract, You are granted the Licensed Rights in consideration of Your acceptance of these terms
    and conditions, and the Licensor grants You such rights in consideration of benefits the Licensor receives from
    making the Licensed Material available under these terms and conditions.
"""
_TEXTS_BY_LICENSE = {
    "AGPL-3.0": [_GNU_NOTICE.format("Affero General", 3), _AGPL_PREAMBLE],
    "Apache-2.0": [_APACHE_GRANT, _APACHE_GRANT + _APACHE_DISCLAIMER],
    "BSD-2-Clause": [_BSD_CONDITIONS, _BSD_CONDITIONS + _BSD_DISCLAIMER],
    "BSD-3-Clause": [
        _BSD_NO_ENDORSEMENT,
        _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT,
        _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    ],
    "CC-BY-4.0": [_CC_ACCEPTANCE.format("Attribution")],
    "CC-BY-NC-4.0": [_CC_ACCEPTANCE.format("Attribution-NonCommercial")],
    "CC-BY-NC-ND-4.0": [
        _CC_ACCEPTANCE.format("Attribution-NonCommercial-NoDerivatives")
    ],
    "CC-BY-NC-SA-4.0": [_CC_ACCEPTANCE.format("Attribution-NonCommercial-ShareAlike")],
    "CC-BY-ND-4.0": [_CC_ACCEPTANCE.format("Attribution-NoDerivatives")],
    "CC-BY-SA-4.0": [_CC_ACCEPTANCE.format("Attribution-ShareAlike")],
    "EPL-2.0": [_EPL_NOTICE],
    "GPL-2.0": [_GNU_NOTICE.format("General", 2)],
    "GPL-3.0": [_GNU_NOTICE.format("General", 3)],
    "ISC": [_ISC_GRANT],
    "LGPL-3.0": [_GNU_NOTICE.format("Lesser General", 3)],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
    "MIT": [_MIT_GRANT, _MIT_GRANT + _MIT_CONDITIONS],
    "MPL-2.0": [_MPL_NOTICE],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}

TEMPLATES = tuple(
    Template(spdx_id, family, text)
    for family, licenses in _LICENSE_NAMES_BY_FAMILY.items()
    for spdx_id, names in licenses.items()
    for text in (
        *(f"{prefix} {name}" for prefix in _NOTICE_PREFIXES for name in names),
        *_TEXTS_BY_LICENSE.get(spdx_id, []),
        *([FULL_TEXTS[spdx_id]] if spdx_id in FULL_TEXTS else []),
        f"SPDX-License-Identifier: {spdx_id}",
    )
)
