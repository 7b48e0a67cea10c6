"""Licence texts and notices that the licence scan compares with: name, then wording without names and years.

Whole texts of longer licences are in the folder `licence_files`, one file for each.
"""

from pkgutil import get_data

FILES = (
    "Apache-2.0 Artistic-1.0-Perl BSL-1.0 CC0-1.0 EPL-1.0 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0 MPL-1.1 MPL-2.0 Unlicense"
).split()

AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
ISC_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""
BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
BSD_ADVERTS = """3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization."""
BSD_AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD = {"BSD-2-Clause": BSD_2, "BSD-3-Clause": f"{BSD_2} 3. {BSD_NAMES}", "BSD-4-Clause": f"{BSD_2} {BSD_ADVERTS} 4. {BSD_NAMES}"}

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any
purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but
is not required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the
original software. 3. This notice may not be removed or altered from any source distribution."""

AFFERO_13 = """13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of
this License, if you modify the Program, your modified version must prominently offer all users interacting with it
remotely through a computer network (if your version supports such interaction) an opportunity to receive the
Corresponding Source of your version by providing access to the Corresponding Source from a network server at no charge,
through some standard or customary means of facilitating copying of software. This Corresponding Source shall include the
Corresponding Source for any work covered by version 3 of the GNU General Public License that is incorporated pursuant to
the following paragraph. Notwithstanding any other provision of this License, you have permission to link or combine any
covered work with a work licensed under version 3 of the GNU General Public License into a single combined work, and to
convey the resulting work. The terms of this License will continue to apply to the part which is the covered work, but the
work with which it is combined will remain governed by version 3 of the GNU General Public License."""

GNU = {  # by name: kind and version
    "GPL-1.0": ("", "1"),
    "GPL-2.0": ("", "2"),
    "GPL-3.0": ("", "3"),
    "LGPL-2.0": ("Library ", "2"),
    "LGPL-2.1": ("Lesser ", "2.1"),
    "LGPL-3.0": ("Lesser ", "3"),
    "AGPL-3.0": ("Affero ", "3"),
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _file(name: str) -> str:
    return get_data(__package__, f"licence_files/{name}.txt").decode()


def _affero() -> str:
    """The GNU Affero General Public License: the GPL's text with its own title and section 13."""
    gpl = _file("GPL-3.0").replace("GNU GENERAL PUBLIC LICENSE", "GNU AFFERO GENERAL PUBLIC LICENSE").replace("GNU General Public License", "GNU Affero General Public License")
    before, after = gpl.index("  13. Use with"), gpl.index("  14. Revised")
    return gpl[:before] + AFFERO_13 + "\n\n" + gpl[after:]


def _gnu_notices() -> list[tuple[str, str]]:
    found = []
    for name, (kind, version) in GNU.items():
        licence = f"GNU {kind}General Public License"
        for work in ("program", "library"):
            granted = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {licence} as published by the Free Software Foundation"
            found.append((name, f"{granted}, either version {version} of the License, or (at your option) any later version."))
            found.append((name, f"{granted}, version {version} of the License."))
        found.append((name, f"This work is licensed under the {licence}, version {version}."))
        found += [(name, f"Licensed under the {licence} {v}{version}.") for v in ("version ", "v")]
        short = name.split("-")[0]
        found += [(name, f"Licensed under the {x}.") for x in (name, f"{short}v{version}", f"{short} v{version}", f"{short} version {version}")]
    return found


def _creative_commons_notices() -> list[tuple[str, str]]:
    found = []
    for short, words in CREATIVE_COMMONS.items():
        for version, kind in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            name = f"CC-{short}-{version}"
            found.append((name, f"Licensed under CC {short} {version}."))
            found.append((name, f"This work is licensed under a Creative Commons {words} {version} {kind} License."))
            found.append((name, f"Licensed under the Creative Commons {words} {version} License."))
    return found


TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""),
    *((name, f"Released under the {x} License.") for name in BSD for x in (name, name.replace("-", " ", 1))),
    *BSD.items(),
    *((name, f"{text} {BSD_AS_IS}") for name, text in BSD.items()),
    *_creative_commons_notices(),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public License
2.0 which is available at https://www.eclipse.org/legal/epl-2.0/."""),
    ("EPL-1.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public License
v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html."""),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    *_gnu_notices(),
    ("ISC", "Released under the ISC License."),
    ("ISC", ISC),
    ("ISC", f"{ISC} {ISC_AS_IS}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", MIT),
    ("MIT", f"{MIT} {AS_IS}"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", ZLIB),
    *((name, _file(name)) for name in FILES),
    ("AGPL-3.0", _affero()),
    ("all-rights-reserved", "All rights reserved."),
]
