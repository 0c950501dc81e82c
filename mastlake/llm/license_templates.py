"""Templates for common license texts and notices, written in the `templates` module's markup."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license template. `form` is `phrase` (a mention), `notice` (applies a license) or `text` (the full license)."""

    label: str
    form: str
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _variable(name: str, min_words: int, max_words: int) -> str:
    return f'<<var;name="{name}";words="{min_words}-{max_words}">>'


def _build_gnu_templates(label: str, name: str, version: str) -> list[Template]:
    work = _variable("work", 1, 4)
    header = f"""
        is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
        published by the Free Software Foundation, {_optional("either")} version {version}
        {_optional("of the License")} {_optional("or (at your option) any later version.")}
        <<beginOptional>>{work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
        without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
        GNU {name} for more details.<<endOptional>>"""
    short_notice = f"""{_optional("This work is")} {_optional("licensed")} under {_optional("the terms of")} the
        GNU {name}, version {version}"""
    return [Template(label, "notice", header), Template(label, "notice", short_notice)]


def _build_creative_commons_templates(label: str, terms: str) -> list[Template]:
    prefix = f"{_optional('This work is')} {_optional('licensed')} under {_variable('article', 0, 1)}"
    version = f"{_variable('major version', 1, 1)}.0 {_optional('International')} {_optional('License')}"
    return [
        Template(label, "notice", f"{prefix} {name} {version}")
        for name in (label, f"Creative Commons {terms}")
    ]


def _build_bsd_template(label: str, third_clause: str) -> Template:
    bullet = _variable("bullet", 0, 1)
    holders = _variable("holders", 1, 12)
    text = f"""
        Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met:
        {bullet} Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer.
        {bullet} Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided with
        the distribution.
        {third_clause}
        THIS SOFTWARE IS PROVIDED BY {holders} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT
        NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
        DISCLAIMED. IN NO EVENT SHALL {holders} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
        EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
        OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
        THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
        OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
        SUCH DAMAGE."""
    return Template(label, "text", text)


_NO_ENDORSEMENT = f"""
    {_variable("bullet", 0, 1)} Neither the name of {_variable("holder", 1, 12)} nor the names of its contributors may be
    used to endorse or promote products derived from this software without specific prior written permission."""

_MIT = f"""
    <<beginOptional>>{_optional("The")} MIT License {_optional("(MIT)")}<<endOptional>>
    <<beginOptional>>Copyright {_variable("years and holders", 1, 20)}<<endOptional>>
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including
    without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
    following conditions:
    The above copyright notice and this permission notice {_optional("(including the next paragraph)")} shall
    be included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
    LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
    EVENT SHALL {_variable("holders", 1, 12)} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
    ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE
    OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = f"""
    {_optional("ISC License")} <<beginOptional>>Copyright {_variable("years and holders", 1, 20)}<<endOptional>>
    Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission notice appear
    in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND {_variable("author", 1, 8)} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
    SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
    {_variable("author", 1, 8)} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
    WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
    OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_APACHE_NOTICE = f"""
    Licensed under the Apache License, Version 2.0
    <<beginOptional>>(the "License"); you may not use this file except in compliance with the License. You may
    obtain a copy of the License at {_variable("address", 1, 12)}
    Unless required by applicable law or agreed to in writing, software distributed under the License is
    distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
    See the License for the specific language governing permissions and limitations under the
    License.<<endOptional>>"""

_MOZILLA_NOTICE = f"""
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
    {_optional("If a copy of the MPL was not distributed with this file, You can obtain one at")}"""

_ALL_RIGHTS_RESERVED = f"<<beginOptional>>Copyright {_variable('years and holders', 1, 12)}<<endOptional>> All rights reserved."

TEMPLATES = (
    Template("mit", "phrase", "under the MIT license"),
    Template("apache-2", "phrase", "Apache License, Version 2"),
    Template("cc-by-nc", "phrase", "CC BY-NC"),
    Template("mit", "text", _MIT),
    Template("isc", "text", _ISC),
    _build_bsd_template("bsd-2-clause", ""),
    _build_bsd_template("bsd-3-clause", _NO_ENDORSEMENT),
    Template(
        "mit",
        "notice",
        f"{_optional('Released')} under {_optional('the terms of')} the MIT License",
    ),
    Template("apache-2", "notice", _APACHE_NOTICE),
    Template("mpl-2", "notice", _MOZILLA_NOTICE),
    *_build_gnu_templates("gpl-2", "General Public License", "2"),
    *_build_gnu_templates("gpl-3", "General Public License", "3"),
    *_build_gnu_templates("lgpl-2.1", "Lesser General Public License", "2.1"),
    *_build_gnu_templates("lgpl-3", "Lesser General Public License", "3"),
    *_build_gnu_templates("agpl-3", "Affero General Public License", "3"),
    *_build_creative_commons_templates("cc-by", "Attribution"),
    *_build_creative_commons_templates("cc-by-sa", "Attribution-ShareAlike"),
    *_build_creative_commons_templates("cc-by-nd", "Attribution-NoDerivatives"),
    *_build_creative_commons_templates("cc-by-nc", "Attribution-NonCommercial"),
    *_build_creative_commons_templates(
        "cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"
    ),
    *_build_creative_commons_templates(
        "cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"
    ),
    Template(
        "unlicense",
        "notice",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("all-rights-reserved", "notice", _ALL_RIGHTS_RESERVED),
)
