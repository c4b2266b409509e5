from lakemover.cli import main

raise SystemExit(main())
