"""Text templates for detecting common licences."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence notice or excerpt. Licences in the same `family` share much of their text."""

    license: str
    family: str
    text: str


_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:
"""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies.
"""
_MPL_NOTICE = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
"""
_UNLICENSE_NOTICE = (
    "This is free and unencumbered software released into the public domain."
)
_GNU_GRANT = """
    you can redistribute it and/or modify it under the terms of the GNU {name} License as published
    by the Free Software Foundation, either version {version} of the License
"""

# GNU licence names and versions, keyed by SPDX id.
_GNU_LICENSES = {
    "GPL-2.0": ("General Public", "2"),
    "GPL-3.0": ("General Public", "3"),
    "LGPL-2.1": ("Lesser General Public", "2.1"),
    "LGPL-3.0": ("Lesser General Public", "3"),
    "AGPL-3.0": ("Affero General Public", "3"),
}
# Creative Commons 4.0 licence names, keyed by abbreviation.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

COMMON_LICENSES = (
    LicenseTemplate("MIT", "MIT", "under the MIT License"),
    LicenseTemplate("MIT", "MIT", _MIT_GRANT),
    LicenseTemplate("ISC", "ISC", _ISC_GRANT),
    LicenseTemplate("BSD-2-Clause", "BSD", _BSD_CONDITIONS),
    LicenseTemplate("BSD-3-Clause", "BSD", _BSD_CONDITIONS + _BSD_THIRD_CLAUSE),
    LicenseTemplate("Apache-2.0", "Apache", "under the Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", "Apache", "Apache License Version 2.0, January 2004"),
    LicenseTemplate("MPL-2.0", "MPL", _MPL_NOTICE),
    *(
        LicenseTemplate(spdx_id, "GNU", notice.format(name=name, version=version))
        for spdx_id, (name, version) in _GNU_LICENSES.items()
        for notice in ("GNU {name} License, version {version}", _GNU_GRANT)
    ),
    *(
        LicenseTemplate(f"CC-{abbreviation}-4.0", "CC", notice)
        for abbreviation, name in _CREATIVE_COMMONS.items()
        for notice in (
            f"CC {abbreviation} 4.0",
            f"Creative Commons {name} 4.0 International",
        )
    ),
    LicenseTemplate("CC0-1.0", "CC0", "CC0 1.0 Universal"),
    LicenseTemplate("Unlicense", "Unlicense", _UNLICENSE_NOTICE),
    LicenseTemplate("All-Rights-Reserved", "Reserved", "All rights reserved."),
)
