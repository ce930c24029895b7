"""Default phrases and templates for licence detection."""

# Licence names that identify a licence by exact phrase match, mapped to their labels.
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Standard notices and distinctive sentences from the public licence texts, keyed by label.
LICENSE_TEMPLATES = {
    "agpl": (
        "This work is licensed under the GNU Affero General Public License",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public"
        " License as published by the Free Software Foundation",
    ),
    "all-rights-reserved": ("All rights reserved",),
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD",
    ),
    "cc-by": (
        "Licensed under CC BY",
        "This work is licensed under a Creative Commons Attribution License",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC",
        "This work is licensed under a Creative Commons Attribution-NonCommercial License",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives License",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA",
        "This work is licensed under a Creative Commons Attribution-ShareAlike License",
    ),
    "cc0": (
        "CC0 1.0 Universal Public Domain Dedication",
        "Has waived all copyright and related or neighboring rights to this work",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License",
        "You can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "lgpl": (
        "This work is licensed under the GNU Lesser General Public License",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public"
        " License as published by the Free Software Foundation",
    ),
    "mit": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}
