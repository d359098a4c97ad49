"""Default phrases, templates and override rules for the license scan."""

# License names matched as exact word sequences, mapped to their labels.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Names of common public licenses and characteristic sentences from their standard notices, mapped to their labels.
# Bracketed words are required for a match because they distinguish the license from similar ones.
LICENSE_TEMPLATES = {
    "Licensed under the [Apache License], Version 2.0": "apache",
    "Unless required by applicable law or [agreed to in writing], software distributed under the License is distributed"
    " on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied": "apache",
    "Redistribution and use in [source and binary forms], with or without modification, are permitted provided that the"
    " following conditions are met": "bsd",
    "Creative [Commons Attribution]": "cc-by",
    "Creative Commons [Attribution-NonCommercial]": "cc-by-nc",
    "Creative Commons [Attribution-Non-Commercial]": "cc-by-nc",
    "CC [BY-NC]": "cc-by-nc",
    "Creative Commons [Attribution-NoDerivatives]": "cc-by-nd",
    "Creative Commons [Attribution-NoDerivs]": "cc-by-nd",
    "Attribution-[NonCommercial-NoDerivatives]": "cc-by-nd",
    "CC [BY-ND]": "cc-by-nd",
    "Creative Commons [Attribution-ShareAlike]": "cc-by-sa",
    "Creative Commons [Attribution-Share Alike]": "cc-by-sa",
    "Attribution-[NonCommercial-ShareAlike]": "cc-by-sa",
    "CC [BY-SA]": "cc-by-sa",
    "To the extent possible under law, the author has [waived all copyright] and related or neighboring rights to this"
    " work": "cc0",
    "This program is free software: you can redistribute it and/or modify it under the terms of the [GNU General]"
    " Public License as published by the Free Software Foundation": "gpl",
    "[GNU General] Public License": "gpl",
    "[Affero General] Public License": "agpl",
    "[Lesser General] Public License": "lgpl",
    "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU [Free"
    " Documentation] License": "gfdl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose [with or without fee] is hereby"
    " granted, provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files (the Software), to deal in the Software [without restriction]": "mit",
    "Released under the [MIT License]": "mit",
    "This Source Code Form is subject to the terms of the [Mozilla Public] License, v. 2.0": "mpl",
    "[Mozilla Public] License": "mpl",
    "This is [free and unencumbered] software released into the public domain": "unlicense",
    "[All rights reserved]": "all-rights-reserved",
}

# Maps a label to the more permissive label it overrides within a block, since its text also matches that license.
LICENSE_OVERRIDES = {"cc-by-nc": "cc-by", "cc-by-nd": "cc-by", "cc-by-sa": "cc-by"}
