"""Standard texts and notices of common licences, as (label, template) pairs."""

# Licence names that are reported even without a full text or notice.
MENTIONS = (
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
)


def _one_of(*alternatives: str) -> str:
    return f'<<var;name="wording";match="{"|".join(alternatives)}">>'


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


_HOLDER = '<<var;name="holder";match=".{1,20}">>'
_BULLET = '<<var;name="bullet";match=".{0,1}">>'
_LICENSE = _one_of("license", "licence")
_HTTP = _one_of("http", "https")
_THIS_WORK = f"This {_one_of('work', 'program', 'library', 'file', 'software', 'code', 'project')}"
_GRANT_PREFIX = (
    f"{_optional(f'{_THIS_WORK} is')} "
    f"{_one_of('licensed', 'released', 'distributed', 'available')} "
    f"under {_optional('the terms of')} {_optional(_one_of('the', 'a', 'an'))}"
)

_MIT = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice {_optional("(including the next paragraph)")}
shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
{_one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = f"""
Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND {_HOLDER} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {_HOLDER} BE
LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER
RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

_BSD_CONDITIONS = f"""
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

{_BULLET} Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.

{_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""

_BSD_ENDORSEMENT = f"""
{_BULLET} Neither the name of {_HOLDER} nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = f"""
THIS SOFTWARE IS PROVIDED BY {_HOLDER} "AS IS" AND ANY {_one_of("EXPRESS", "EXPRESSED")} OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT
OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE.
"""

_APACHE = f"""
{_GRANT_PREFIX} Apache {_LICENSE}, {_one_of("Version 2.0", "2.0", "v2.0")}
<<beginOptional>> (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at {_HTTP}://www.apache.org/licenses/LICENSE-2.0
<<beginOptional>> Unless required by applicable law or agreed to in writing, software distributed
under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
either express or implied. See the License for the specific language governing permissions and
limitations under the License. <<endOptional>> <<endOptional>>
"""

_MOZILLA = f"""
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
<<beginOptional>> If a copy of the MPL was not distributed with this file, You can obtain one at
{_HTTP}://mozilla.org/MPL/2.0/. <<endOptional>>
"""

# Maps each GNU licence label to its (name, version).
_GNU = {
    "gpl-2.0": ("General Public License", "2"),
    "gpl-3.0": ("General Public License", "3"),
    "lgpl-2.1": ("Lesser General Public License", "2.1"),
    "lgpl-3.0": ("Lesser General Public License", "3"),
    "agpl-3.0": ("Affero General Public License", "3"),
}

# Creative Commons licence conditions and their published combinations.
_CC_CONDITIONS = {
    "by": "Attribution",
    "nc": _one_of("NonCommercial", "Non-Commercial"),
    "nd": _one_of("NoDerivatives", "NoDerivs"),
    "sa": _one_of("ShareAlike", "Share-Alike"),
}
_CC_VARIANTS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")


def _gnu_notices(name: str, version: str) -> tuple[str, str]:
    version_pattern = (
        f"{_one_of(f'version {version}', f'v{version}')} {_optional('.0')}"
    )
    header = f"""
    {_optional(_THIS_WORK)} is free software: you can redistribute it and/or modify it under the
    terms of the GNU {name} as published by the Free Software Foundation, {_optional("either")}
    {version_pattern} {_optional("of the License")} {_optional("or (at your option) any later version")}
    """
    return f"{_GRANT_PREFIX} {_optional('GNU')} {name}, {version_pattern}", header


def _creative_commons_notices(variant: str, version: str) -> tuple[str, str]:
    full_name = " ".join(_CC_CONDITIONS[condition] for condition in variant.split("-"))
    suffix = f"{version} {_optional(_one_of('International', 'Unported'))} {_optional(_LICENSE)}"
    return (
        f"{_GRANT_PREFIX} CC {variant} {suffix}",
        f"{_GRANT_PREFIX} Creative Commons {full_name} {suffix}",
    )


TEMPLATES = (
    ("mit-text", _MIT),
    ("mit-notice", f"{_GRANT_PREFIX} MIT {_LICENSE}"),
    ("isc", _ISC),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    ("apache-2.0", _APACHE),
    ("mpl-2.0", _MOZILLA),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("all-rights-reserved", "All rights reserved."),
    *(
        (label, notice)
        for label, spec in _GNU.items()
        for notice in _gnu_notices(*spec)
    ),
    *(
        (f"cc-{variant}-{version}", notice)
        for variant in _CC_VARIANTS
        for version in ("3.0", "4.0")
        for notice in _creative_commons_notices(variant, version)
    ),
)
