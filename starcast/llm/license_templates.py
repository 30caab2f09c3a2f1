"""Default license names and notices used by the license scanner."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A ``text`` to search for, the ``label`` assigned to matches, and its ``kind`` of evidence."""

    label: str
    kind: str
    text: str


# License family names.
FAMILIES = (
    LicenseTemplate("gpl", "family", "GNU General Public License"),
    LicenseTemplate("apache", "family", "Apache License"),
    LicenseTemplate("cc-by", "family", "CC BY"),
    LicenseTemplate("mit", "family", "MIT License"),
)

# Names of specific versions and variants, and short rights statements.
VARIANTS = (
    LicenseTemplate("gpl-2.0", "variant", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3.0", "variant", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl", "variant", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "variant", "GNU Affero General Public License"),
    LicenseTemplate("apache-2.0", "variant", "Apache License, Version 2.0"),
    LicenseTemplate("mpl", "variant", "Mozilla Public License"),
    LicenseTemplate("cc-by", "variant", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "variant", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "variant", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "variant", "CC BY-SA"),
    LicenseTemplate("cc0", "variant", "CC0 1.0"),
    LicenseTemplate("rights-reserved", "variant", "All rights reserved"),
)

# Standard notice text for each license.
NOTICES = (
    LicenseTemplate(
        "mit",
        "notice",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    LicenseTemplate(
        "apache-2.0",
        "notice",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to
        in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
        for the specific language governing permissions and limitations under the License.""",
    ),
    LicenseTemplate(
        "gpl",
        "notice",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    ),
    LicenseTemplate(
        "lgpl",
        "notice",
        """This library is free software; you can redistribute it and/or modify it under the terms
        of the GNU Lesser General Public License as published by the Free Software Foundation;
        either version 2.1 of the License, or (at your option) any later version.""",
    ),
    LicenseTemplate(
        "bsd",
        "notice",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    ),
    LicenseTemplate(
        "isc",
        "notice",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "notice",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
        a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    ),
    LicenseTemplate(
        "unlicense",
        "notice",
        """This is free and unencumbered software released into the public domain. Anyone is free
        to copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
        any means.""",
    ),
)

TEMPLATES = FAMILIES + VARIANTS + NOTICES
