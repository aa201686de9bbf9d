"""Templates for detecting common licences by their names and the opening text of their standard notices."""

from __future__ import annotations

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Terms and versions that make up Creative Commons licence names.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CREATIVE_COMMONS_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# Licence aliases, keyed by SPDX identifier.
_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License 3", "GNU AGPL 3"],
    "Apache-1.1": ["Apache Software License 1.1"],
    "Apache-2.0": ["Apache License 2.0"],
    "Artistic-1.0": ["Artistic License"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["3-Clause BSD License", "New BSD License"],
    "BSL-1.0": ["Boost Software License 1.0"],
    **{
        f"CC-{terms}-{version}": [f"Creative Commons {name} {version} {scope} License"]
        for terms, name in _CREATIVE_COMMONS_TERMS.items()
        for version, scope in _CREATIVE_COMMONS_VERSIONS.items()
    },
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication"],
    "CDDL-1.0": ["Common Development and Distribution License 1.0"],
    "EPL-1.0": ["Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "EUPL-1.2": ["European Union Public Licence 1.2"],
    "GFDL-1.2": ["GNU Free Documentation License 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License 1.3"],
    "GPL-1.0": ["GNU General Public License 1", "GNU GPL 1"],
    "GPL-2.0": ["GNU General Public License 2", "GNU GPL 2"],
    "GPL-3.0": ["GNU General Public License 3", "GNU GPL 3"],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License 2"],
    "LGPL-2.1": ["GNU Lesser General Public License 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License 3"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    "OFL-1.1": ["SIL Open Font License 1.1"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "Zlib": ["zlib License"],
}

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public
License for more details. You should have received a copy of the GNU {kind} Public License along with this program."""

_BSD_NOTICE = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS
OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

NOTICES = {
    "AGPL-3.0": _GNU_NOTICE.format(kind="Affero General", version="3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD_NOTICE.format(third_clause=""),
    "BSD-3-Clause": _BSD_NOTICE.format(third_clause=_BSD_THIRD_CLAUSE),
    "GPL-2.0": _GNU_NOTICE.format(kind="General", version="2"),
    "GPL-3.0": _GNU_NOTICE.format(kind="General", version="3"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS.""",
    "LGPL-2.0": _GNU_NOTICE.format(kind="Library General", version="2"),
    "LGPL-2.1": _GNU_NOTICE.format(kind="Lesser General", version="2.1"),
    "LGPL-3.0": _GNU_NOTICE.format(kind="Lesser General", version="3"),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}

TEMPLATES: tuple[tuple[str, str], ...] = (
    *(
        (spdx_id, name)
        for spdx_id, names in _NAMES.items()
        for name in (spdx_id, *names)
    ),
    *NOTICES.items(),
)
