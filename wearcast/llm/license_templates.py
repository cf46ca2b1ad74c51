"""License matching templates: standard notices and license text excerpts, keyed by SPDX identifier."""

_WARRANTY = """The software is provided "as is", without warranty of any kind, express or implied, including but not
limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall
the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of contract,
tort or otherwise, arising from, out of or in connection with the software or the use or other dealings in the
software."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_BSD_WARRANTY = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed."""


def _build_gnu_templates(
    spdx_prefix: str, variant: str, version: str, spdx_version: str
) -> tuple[str, ...]:
    name = f"GNU {variant}General Public License"
    return (
        f"Licensed under the {name}, version {version}.",
        f"SPDX-License-Identifier: {spdx_prefix}-{spdx_version}-or-later",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
        f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
        "later version.",
    )


def _build_creative_commons_templates(code: str, title: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {code} 4.0.",
        f"Creative Commons {title} 4.0 International License",
    )


TEMPLATES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": _build_gnu_templates("AGPL", "Affero ", "3", "3.0"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License.",
        f"{_BSD_CONDITIONS} {_BSD_WARRANTY}",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_WARRANTY}",
    ),
    "CC-BY-4.0": _build_creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-SA-4.0": _build_creative_commons_templates(
        "BY-SA", "Attribution-ShareAlike"
    ),
    "CC0-1.0": (
        "Creative Commons CC0 1.0 Universal Public Domain Dedication",
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related "
        "Rights (defined below) upon the creator and subsequent owner(s) of an original work of authorship",
    ),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License - v 2.0"),
    "GFDL-1.2": ("GNU Free Documentation License, Version 1.2",),
    "GFDL-1.3": ("GNU Free Documentation License, Version 1.3",),
    "GPL-1.0": _build_gnu_templates("GPL", "", "1", "1.0"),
    "GPL-2.0": _build_gnu_templates("GPL", "", "2", "2.0"),
    "GPL-3.0": _build_gnu_templates("GPL", "", "3", "3.0"),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL-2.0": _build_gnu_templates("LGPL", "Library ", "2", "2.0"),
    "LGPL-2.1": _build_gnu_templates("LGPL", "Lesser ", "2.1", "2.1"),
    "LGPL-3.0": _build_gnu_templates("LGPL", "Lesser ", "3", "3.0"),
    "MIT": (
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        f"substantial portions of the Software. {_WARRANTY}",
    ),
    "MPL-1.1": ("Mozilla Public License Version 1.1",),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "LicenseRef-All-Rights-Reserved": (
        "Copyright. All rights reserved.",
        "All rights reserved.",
    ),
}

# "All rights reserved" often appears alongside open licenses, so it applies only when no other license matches.
FALLBACK_LICENSE = "LicenseRef-All-Rights-Reserved"
