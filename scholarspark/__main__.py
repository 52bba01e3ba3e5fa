import sys

from scholarspark.cli import main

sys.exit(main())
