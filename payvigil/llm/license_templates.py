"""Templates for common licenses: license texts, file headers and one-line notices."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """One ``form`` of a license's standard text. ``license`` is its SPDX identifier."""

    license: str
    form: str
    text: str


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_GNU_FORMS = {
    "notice": "This work is licensed under the GNU {name} Public License, version {version}",
    "name": "GNU {name} Public License, version {version}",
    "header": """is free software: you can redistribute it and/or modify it under the terms of the
    GNU {name} Public License as published by the Free Software Foundation, either version {version}
    of the License, or (at your option) any later version.""",
}
_GNU_LICENSES = [
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]

_CC_FORMS = {
    "notice": "Licensed under CC {code} {version}",
    "code": "CC {code} {version}",
    "name": "Creative Commons {name} {version}",
}
_CC_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    Template("MIT", "text", _MIT),
    Template("MIT", "notice", "Released under the MIT License"),
    Template("MIT", "name", "under the MIT License"),
    Template("ISC", "text", _ISC),
    Template("BSD-2-Clause", "text", _BSD),
    Template("BSD-3-Clause", "text", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    Template("Apache-2.0", "header", _APACHE),
    Template("Apache-2.0", "notice", "Licensed under the Apache License, Version 2.0"),
    Template("Apache-2.0", "name", "Apache License, Version 2.0"),
    Template("MPL-2.0", "header", _MOZILLA),
    Template("Unlicense", "text", _UNLICENSE),
    Template("CC0-1.0", "name", "CC0 1.0 Universal"),
    Template("LicenseRef-All-Rights-Reserved", "notice", "All rights reserved"),
    *(
        Template(identifier, form, text.format(name=name, version=version))
        for identifier, name, version in _GNU_LICENSES
        for form, text in _GNU_FORMS.items()
    ),
    *(
        Template(
            f"CC-{code}-{version}",
            form,
            text.format(code=code, name=name, version=version),
        )
        for code, name in _CC_TERMS.items()
        for version in ("3.0", "4.0")
        for form, text in _CC_FORMS.items()
    ),
)
