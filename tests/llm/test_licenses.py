"""License texts and notices as they are in use, and the same with a changed condition."""

from importlib.resources import files

import pyarrow as pa
import pytest

from touchline.llm import licenses

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in
all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED.  IN NO EVENT SHALL THE REGENTS OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""


def labels(text):
    found = licenses.find_wording(pa.array(["Copyright 2020 A. Person\n\n" + text + "\n\nThe end."]), {}, licenses.all_templates())
    return found[0][5]


def terms(label):
    return files("touchline.llm").joinpath("license_texts", label + ".txt").read_text("utf-8")


@pytest.mark.parametrize("label, text, old, new", [
    ("mit", MIT, "following conditions:\n", "following conditions:\n\nThe Software shall not be used for trade.\n"),
    ("mit", MIT, "and/or sell", "but not sell"),
    ("bsd-3-clause", BSD, "with or without\nmodification", "without\nmodification"),
    ("isc", ISC, "for any\npurpose", "for any private\npurpose"),
    ("apache-2.0", terms("apache-2.0"), "royalty-free", "paid"),
    ("cc0-1.0", terms("cc0-1.0"), "irrevocable", "revocable"),
    ("cc-by-sa-4.0", terms("cc-by-sa-4.0"), "royalty-free", "paid"),
    ("gpl-2.0", terms("gpl-2.0"), "verbatim copies", "ten verbatim copies"),
    ("gpl-3.0", terms("gpl-3.0"), "unlimited", "limited"),
    ("lgpl-2.1", terms("lgpl-2.1"), "verbatim copies", "ten verbatim copies"),
    ("lgpl-3.0", terms("lgpl-3.0"), "You may convey", "You may not convey"),
    ("mpl-2.0", terms("mpl-2.0"), "royalty-free", "paid"),
])
def test_whole_licenses_and_changed_ones(label, text, old, new):
    assert label in labels(text).split(",")
    assert old in text and label not in labels(text.replace(old, new)).split(",")


def test_two_clauses_and_curly_quotes():
    start, end = BSD.index("3. Neither"), BSD.index("THIS SOFTWARE IS")
    assert labels(BSD[:start] + BSD[end:]) == "bsd-2-clause"
    assert labels(MIT.replace('"Software"', "“Software”").replace('"AS IS"', "“AS IS”")) == "mit"


@pytest.mark.parametrize("label, notice", [
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc-sa-3.0", "Licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License"),
    ("cc-by-nc-nd-4.0", "available under Creative Commons Attribution-Non-Commercial-No-Derivatives 4.0 International"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "distributed under the terms of the Creative Commons Attribution License, which permits use"),
    ("cc-by-4.0", "see https://creativecommons.org/licenses/by/4.0/"),
    ("cc0-1.0", "the author has waived all copyright and related or neighboring rights to this work"),
    ("gpl-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
                "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("gpl-3.0", "released under the GPLv3"),
    ("lgpl-2.1", "Licensed under the GNU Lesser General Public License, version 2.1"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("isc", "Released under the ISC license"),
    ("", "He was licensed under an older law and released under the bridge."),
])
def test_notices(label, notice):
    assert labels(notice) == label
