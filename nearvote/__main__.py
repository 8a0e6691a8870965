from nearvote.cli import main

main()
