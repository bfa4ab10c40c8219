"""Text templates for common licenses and their notices, labeled by SPDX identifier."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text variant of a `license`. `form` names the variant, such as a header or a notice."""

    license: str
    form: str
    text: str


_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_UNLICENSE_GRANT = """
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.
"""

_GPL_NOTICE = "Licensed under the GNU General Public License, version {}."

# Creative Commons license abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_HEADER = (
    "Licensed under a Creative Commons {} 4.0 International License."
)

COMMON_LICENSES = (
    LicenseTemplate("Apache-2.0", "header", _APACHE_HEADER),
    LicenseTemplate(
        "Apache-2.0", "notice", "Licensed under the Apache License, Version 2.0."
    ),
    LicenseTemplate("BSD-2-Clause", "grant", _BSD_CONDITIONS),
    LicenseTemplate("BSD-3-Clause", "grant", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT),
    *(
        LicenseTemplate(
            f"CC-{short_name}-4.0", "header", _CREATIVE_COMMONS_HEADER.format(full_name)
        )
        for short_name, full_name in _CREATIVE_COMMONS.items()
    ),
    *(
        LicenseTemplate(
            f"CC-{short_name}-4.0", "notice", f"Licensed under CC {short_name} 4.0."
        )
        for short_name in _CREATIVE_COMMONS
    ),
    *(
        LicenseTemplate(f"GPL-{n}.0-or-later", "header", _GPL_HEADER.format(n))
        for n in (2, 3)
    ),
    *(
        LicenseTemplate(f"GPL-{n}.0-only", "notice", _GPL_NOTICE.format(n))
        for n in (2, 3)
    ),
    LicenseTemplate("ISC", "grant", _ISC_GRANT),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "notice", "All rights reserved."),
    LicenseTemplate("MIT", "grant", _MIT_GRANT),
    LicenseTemplate("MIT", "notice", "Licensed under the MIT License."),
    LicenseTemplate("MIT", "release notice", "Released under the MIT License."),
    LicenseTemplate("MPL-2.0", "header", _MPL_HEADER),
    LicenseTemplate("Unlicense", "grant", _UNLICENSE_GRANT),
)
