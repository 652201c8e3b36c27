"""Wordings of common licenses: one-line notices, standard headers, full texts.

``NOTICES`` has the wordings and ``DECIDING`` the phrases of each that a text
must hold word for word.  Further wordings of a license have names of the form
``license/number``.
"""

from __future__ import annotations

from importlib.resources import files

# License, deciding phrases, and ways to name it in "licensed under ...".
NAMES = [
    ("apache-2.0", ["apache", "2.0"], ["Apache License 2.0", "Apache 2.0 License"]),
    ("apache-2.0", ["apache-2.0"], ["Apache-2.0 License"]),
    ("apache-1.1", ["apache", "1.1"], ["Apache Software License 1.1"]),
    ("mit", ["mit license"], ["MIT License"]),
    ("bsd", ["bsd"], ["BSD License"]),
    ("bsd-2-clause", ["bsd 2-clause"], ["BSD 2-Clause License"]),
    ("bsd-2-clause", ["2-clause bsd"], ["2-Clause BSD License"]),
    ("bsd-2-clause", ["simplified bsd"], ["Simplified BSD License"]),
    ("bsd-3-clause", ["bsd 3-clause"], ["BSD 3-Clause License"]),
    ("bsd-3-clause", ["3-clause bsd"], ["3-Clause BSD License"]),
    ("bsd-3-clause", ["new bsd"], ["New BSD License"]),
    ("isc", ["isc license"], ["ISC License"]),
    ("zlib", ["zlib license"], ["zlib License"]),
    ("bsl-1.0", ["boost software license"], ["Boost Software License"]),
    ("artistic-2.0", ["artistic license", "2.0"], ["Artistic License 2.0"]),
    ("artistic-1.0", ["artistic license"], ["Artistic License"]),
    ("cddl-1.0", ["common development and distribution license"], ["Common Development and Distribution License"]),
    ("cc0-1.0", ["cc0"], ["CC0"]),
    *[(f"mpl-{v}", ["mozilla public license", v], [f"Mozilla Public License {v}"]) for v in ("1.0", "1.1", "2.0")],
    *[(f"mpl-{v}", [f"mpl {v}"], [f"MPL {v}"]) for v in ("1.0", "1.1", "2.0")],
    *[(f"epl-{v}", ["eclipse public license", v], [f"Eclipse Public License {v}"]) for v in ("1.0", "2.0")],
    *[(f"epl-{v}", [f"epl {v}"], [f"EPL {v}"]) for v in ("1.0", "2.0")],
    *[(f"gfdl-{v}", ["gnu free documentation license", v], [f"GNU Free Documentation License {v}"])
      for v in ("1.1", "1.2", "1.3")],
]

# The GNU licenses: family, full name, short name, versions.
GNU = [
    ("gpl", "GNU General Public License", "GPL", ["1", "2", "3"]),
    ("lgpl", "GNU Lesser General Public License", "LGPL", ["2.1", "3"]),
    ("lgpl", "GNU Library General Public License", "LGPL", ["2"]),
    ("agpl", "GNU Affero General Public License", "AGPL", ["3"]),
]

# Creative Commons: short and long names of the conditions, with older spellings.
COMMONS = [
    ("by", ["Attribution"]),
    ("by-sa", ["Attribution-ShareAlike", "Attribution-Share Alike"]),
    ("by-nd", ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"]),
    ("by-nc", ["Attribution-NonCommercial", "Attribution-Non-Commercial"]),
    ("by-nc-sa", ["Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike"]),
    ("by-nc-nd", ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs",
                  "Attribution-Noncommercial-No Derivative Works"]),
]

GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
    "later version.")
GNU_ONLY_HEADER = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the {name}, "
    "version {version}, as published by the Free Software Foundation.")

DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
    "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
    "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
    "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH "
    "DAMAGE.")
BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution. ")
BSD_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. ")
BSD_START = "redistribution and use in source and binary forms"

# Headers and short texts: license, deciding phrases, wording.
PARAGRAPHS = [
    ("apache-2.0", ["apache license", "version 2.0"],
     'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
     "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
     "required by applicable law or agreed to in writing, software distributed under the License is distributed on "
     'an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for '
     "the specific language governing permissions and limitations under the License."),
    ("apache-2.0", ["grants to you a perpetual", "copyright license"],
     "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, "
     "worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare "
     "Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work and such "
     "Derivative Works in Source or Object form."),
    ("mpl-2.0", ["mozilla public license", "2.0"],
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
     "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("mpl-1.1", ["mozilla public license", "version 1.1"],
     'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not '
     "use this file except in compliance with the License."),
    ("epl-2.0", ["eclipse public license", "2.0"],
     "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
     "2.0 which is available at"),
    ("epl-1.0", ["eclipse public license", "v1.0"],
     "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
     "v1.0 which accompanies this distribution"),
    ("bsd-2-clause", [BSD_START], BSD_TERMS + DISCLAIMER),
    ("bsd-3-clause", [BSD_START, "endorse or promote products derived from"],
     BSD_TERMS + BSD_ENDORSEMENT + DISCLAIMER),
    ("bsd-4-clause", [BSD_START, "all advertising materials mentioning features"],
     BSD_TERMS + "3. All advertising materials mentioning features or use of this software must display the following "
     "acknowledgement: This product includes software developed by the organization. " + BSD_ENDORSEMENT + DISCLAIMER),
    ("bsd", ["bsd-style license"],
     "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("isc", ["permission to use copy modify", "distribute this software for any purpose"],
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("zlib", ["altered source versions must be plainly marked"],
     "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
     "held liable for any damages arising from the use of this software. Permission is granted to anyone to use this "
     "software for any purpose, including commercial applications, and to alter it and redistribute it freely, "
     "subject to the following restrictions: 1. The origin of this software must not be misrepresented; you must not "
     "claim that you wrote the original software. If you use this software in a product, an acknowledgment in the "
     "product documentation would be appreciated but is not required. 2. Altered source versions must be plainly "
     "marked as such, and must not be misrepresented as being the original software. 3. This notice may not be "
     "removed or altered from any source distribution."),
    ("bsl-1.0", ["obtaining a copy of the software and accompanying documentation covered by this license"],
     "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
     'and accompanying documentation covered by this license (the "Software") to use, reproduce, display, '
     "distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit "
     "third-parties to whom the Software is furnished to do so"),
    ("unlicense", ["unencumbered software released into the public domain"],
     "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
     "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
     "for any purpose, commercial or non-commercial, and by any means."),
]

# Full texts in ``license_texts``: file name and deciding phrases.  The first
# phrase occurs once in its text.
TEXTS = {
    "apache-2.0": ["version 2.0, january 2004"],
    "artistic-1.0": ["the intent of this document is to state the conditions under which a package may be copied"],
    "cc0-1.0": ["cc0 1.0 universal"],
    "gfdl-1.2": ["version 1.2, november 2002"],
    "gfdl-1.3": ["version 1.3, 3 november 2008"],
    "gpl-1.0": ["version 1, february 1989"],
    "gpl-2.0": ["gnu general public license version 2, june 1991"],
    "gpl-3.0": ["gnu general public license version 3, 29 june 2007"],
    "lgpl-2.0": ["library general public license version 2, june 1991"],
    "lgpl-2.1": ["version 2.1, february 1999"],
    "lgpl-3.0": ["lesser general public license version 3, 29 june 2007"],
    "mpl-1.1": ["mozilla public license version 1.1"],
    "mpl-2.0": ["mozilla public license version 2.0"],
}

NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "mit": "Released under the MIT License",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files, to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software"),
    "all-rights-reserved": "All rights reserved",
}
# Phrases that a text must hold word for word to have the notice.
DECIDING = {
    "apache-2.0": ["apache license", "2.0"],
    "gpl-3.0": ["gnu general public license", "version 3"],
    "cc-by-nc-4.0": ["cc by-nc 4.0"],
    "mit": ["mit license"],
}


def _version(family: str, version: str) -> str:
    return f"{family}-{version if '.' in version else version + '.0'}"


def _add(name: str, phrases: list[str], wording: str) -> None:
    key = f"{name}/{len(NOTICES)}"
    NOTICES[key], DECIDING[key] = wording, phrases


def _name_lines() -> list[tuple[str, list[str], str]]:
    """License, deciding phrases and name, for every way to name a license."""
    lines = [(name, phrases, way) for name, phrases, ways in NAMES for way in ways]
    for family, full, short, versions in GNU:
        lines += [(family, [full], full), (family, [short], short)]
        for v in versions:
            name = _version(family, v)
            lines += [(name, [full, f"{mark}{v}"], f"{full} {mark}{v}") for mark in ("version ", "v")]
            lines += [(name, [way], way)
                      for way in (f"{short} version {v}", f"{short} v{v}", f"{short} {v}", f"{short}v{v}")]
    for code, ways in COMMONS:
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            lines.append((f"cc-{code}-{v}", [f"CC {code} {v}"], f"CC {code} {v}"))
            lines += [(f"cc-{code}-{v}", [f"Creative Commons {way} {v}"], f"Creative Commons {way} {v}")
                      for way in ways]
    return lines


def _fill() -> None:
    lines = _name_lines()
    for name, phrases, way in lines:
        for start in ("Licensed under", "under"):
            _add(name, phrases, f"{start} {way}")
    for name in dict.fromkeys(name for name, _, _ in lines):
        tag = f"SPDX-License-Identifier: {name}"
        _add(name, [tag], tag)
        if name.startswith("cc-"):
            link = "creativecommons.org/licenses/" + "/".join(name[3:].rsplit("-", 1))
            _add(name, [link], link)
    for family, full, _, versions in GNU:
        for v in versions:
            for header in (GNU_HEADER, GNU_ONLY_HEADER):
                _add(_version(family, v), [full, f"version {v}"], header.format(name=full, version=v))
    for row in PARAGRAPHS:
        _add(*row)
    for name, phrases in TEXTS.items():
        _add(name, phrases, (files(__package__) / "license_texts" / f"{name}.txt").read_text("utf-8"))


_fill()
